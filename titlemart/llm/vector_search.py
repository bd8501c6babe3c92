"""Exact nearest vectors by inner product, with a vector-approximation file.

Components are whole numbers. Each block of vectors has a coarse copy that
keeps, for every component, only one of a few cells. The cells bound a vector's
inner product with a query from above and below. The exact vectors are then
read in the order of their upper bounds, until no unread one can reach the
query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 16
BLOCK = 4096
# Queries sent to every task at a time (with 64 components, 8 MB); more queries take more passes over the vectors.
QUERIES = 16_384
STEP = 64


def whole_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, v): components as floor(scale * x). Rows with a NULL id or vector,
    or with a NULL, NaN or infinite component, are left out, as are empty vectors."""
    x = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(x, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (table.where(F.col(key).isNotNull() & (F.size(vector) > 0) & fine)
            .select(F.col(key).cast("long").alias("id"), F.transform(x, lambda x: F.floor(x * scale).cast("double")).alias("v")))


class Best:
    """The k best (score, id) of each query so far; ties go to smaller ids."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids, self.k = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max), k

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def search_block(best: Best, queries: np.ndarray, query_ids: np.ndarray, exact: np.ndarray, ids: np.ndarray) -> None:
    """Add to ``best`` what a block of exact vectors has for each query."""
    low, high = exact.min(axis=0), exact.max(axis=0)
    width = np.maximum(np.ceil((high - low + 1) / CELLS), 1)
    cells = ((exact - low) // width).astype(np.uint8)
    floor = cells * width + low
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    # floor <= exact <= floor + width - 1 in each component
    lowest = queries @ floor.T + (down @ (width - 1))[:, None]
    highest = lowest + ((up - down) @ (width - 1))[:, None]
    lowest[query_ids[:, None] == ids] = -np.inf  # rows with a query's own id, however many, are no candidates
    k = len(ids) - best.k
    sure = np.partition(lowest, k, axis=1)[:, k] if k >= 0 else np.full(len(queries), -np.inf)
    for q in range(len(queries)):
        near = np.flatnonzero(highest[q] >= max(sure[q], best.scores[q, -1]))
        near = near[np.argsort(-highest[q, near], kind="stable")]
        step = STEP
        while len(near) and highest[q, near[0]] >= best.scores[q, -1]:
            read, near = near[:step], near[step:]
            read = read[ids[read] != query_ids[q]]
            best.add(q, exact[read] @ queries[q], ids[read])
            step *= 2


def _search(vectors: DataFrame, queries: list, k: int) -> DataFrame:
    asked: dict[int, list] = {}
    for row in queries:
        asked.setdefault(len(row["v"]), []).append(row)
    asked = {n: (np.array([r["id"] for r in rows]), np.array([r["v"] for r in rows])) for n, rows in asked.items()}
    sent = vectors.sparkSession.sparkContext.broadcast(asked)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        best = {n: Best(len(ids), k) for n, (ids, _) in asked.items()}
        for batch in batches:
            ids, v = batch.column("id").to_numpy(), batch.column("v")
            lengths, values = np.diff(v.offsets.to_numpy()), v.flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for n, (query_ids, wanted) in asked.items():
                rows = np.flatnonzero(lengths == n)
                for i in range(0, len(rows), BLOCK):
                    part = rows[i:i + BLOCK]
                    search_block(best[n], wanted, query_ids, values[starts[part][:, None] + np.arange(n)], ids[part])
        for n, found in best.items():
            q, r = np.nonzero(found.scores > -np.inf)
            yield pa.RecordBatch.from_pydict({"query_id": asked[n][0][q], "vec_id": found.ids[q, r],
                                              "score": found.scores[q, r].astype(np.int64)})

    return vectors.mapInArrow(each, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, at_once: int = QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors of the
    highest inner products, other than rows with the query's own id; equal
    scores by smaller id. Both tables come from ``whole_vectors``. Only vectors
    as long as the query count. An empty table gives no rows.

    Every task compares its vectors with a bounded number of queries and keeps
    k for each; more queries are answered in further passes.
    """
    passes = max(ceil(queries.count() / at_once), 1)
    found = None
    for i in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i) if passes > 1 else queries
        each = _search(vectors, part.dropDuplicates().collect(), k)
        found = each if found is None else found.unionByName(each)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
