"""Documents dealt to shards so that bytes, tokens and rows all balance.

Documents with equal texts form a group and stay together. Groups with more
than a small share of the corpus are placed one by one; all others are bundled
by the hash of their text first, so the number of things to place is bounded
whatever the corpus size. Each goes to the shard where the dot product of its
sizes with the shard's residual capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlemart.llm.stored import stored

BUNDLES = 4096  # at least; more where one would hold more than BUNDLE_BYTES
BUNDLE_BYTES = 1 << 28
# How much the balance of bytes, tokens and rows counts. Bytes decide how long a shard takes to read.
WEIGHTS = np.array([16.0, 4.0, 1.0])


def place(sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard for each row of ``sizes`` (one column per dimension, as
    shares of the total). The largest come first; a shard that a thing would
    overfill is taken only if it would overfill all."""
    residual = np.full((n_shards, sizes.shape[1]), 1.0 / n_shards)
    shards = np.zeros(len(sizes), int)
    for i in np.argsort(-sizes.max(axis=1), kind="stable"):
        fits = (residual >= sizes[i]).all(axis=1)
        score = (residual * WEIGHTS) @ sizes[i]
        shards[i] = np.argmax(np.where(fits, score, score - 1e3) if fits.any() else score)
        residual[shards[i]] -= sizes[i]
    return shards


def shard_documents(docs: DataFrame, n_shards: int = 8, key: str = "doc_id", text: str = "text",
                    bundles: int | None = None) -> DataFrame:
    """``docs`` with ``shard`` (0 to n_shards - 1) and ``slot``, which counts the
    rows of a shard from 0 without gaps; columns of these names are replaced.

    A group larger than a shard's capacity in any dimension is divided. NULL
    texts form a group of their own; each row counts one byte more than its
    text has, so that empty rows weigh something too.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    return shard_rows(docs.select(F.struct(*kept).alias("row"), *measures(key, text)), n_shards, bundles).select("row.*", "shard", "slot")


def measures(key: str, text: str) -> list[Column]:
    """What ``shard_rows`` needs to know of a document."""
    return [F.xxhash64(text).alias("_group"), F.xxhash64(key).alias("_key"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("_bytes"),
            (F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1).alias("_tokens")]


def shard_rows(rows: DataFrame, n_shards: int = 8, bundles: int | None = None) -> DataFrame:
    """``row`` of each of ``rows`` (row and ``measures``) with ``shard`` and ``slot``."""
    spark = rows.sparkSession
    sizes = stored(rows.select("_group", "_key", "_bytes", "_tokens"), "shard-sizes")
    sums = [F.sum("_bytes").alias("_bytes"), F.sum("_tokens").alias("_tokens"), F.count(F.lit(1)).alias("_rows")]
    dims = ["_bytes", "_tokens", "_rows"]
    total = sizes.agg(*sums).first()
    if not total["_rows"]:
        return rows.select("row", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    bundles = bundles or max(BUNDLES, total["_bytes"] // BUNDLE_BYTES)
    # At most ``bundles`` groups can exceed 1 / bundles of a total, in each of three dimensions.
    heavy = (sizes.groupBy("_group").agg(*sums)
             .where(" or ".join(f"{d} * {bundles} > {total[d]}" for d in dims)).collect())
    pieces = [(g["_group"], i, int(np.ceil(max(g[d] / total[d] for d in dims) * bundles)))
              for i, g in enumerate(sorted(heavy, key=lambda g: g["_group"]))]
    large = F.broadcast(spark.createDataFrame(pieces, "_group long, _item int, _pieces int"))

    def units(df: DataFrame) -> DataFrame:
        """Each row's item, and the piece of it that is numbered in one task."""
        return df.join(large, "_group", "left").withColumns({
            "_piece": F.when(F.col("_item").isNotNull(), F.pmod("_key", F.col("_pieces"))).otherwise(0).cast("int"),
            "_item": F.coalesce("_item", (F.pmod("_group", F.lit(bundles)) + len(pieces)).cast("int"))}).drop("_pieces")

    parts = sorted(units(sizes).groupBy("_item", "_piece").agg(*sums).collect(), key=lambda r: (r["_item"], r["_piece"]))
    share = np.array([[r[d] / total[d] for d in dims] for r in parts])
    item = np.array([r["_item"] for r in parts])
    whole = np.zeros((item.max() + 1, 3))
    np.add.at(whole, item, share)
    # Pieces of one item are placed together, unless the item is larger than a shard.
    _, together = np.unique([r["_item"] if whole[r["_item"]].max() <= 1 / n_shards else len(whole) + i
                             for i, r in enumerate(parts)], return_inverse=True)
    grouped = np.zeros((together.max() + 1, 3))
    np.add.at(grouped, together, share)
    shards = place(grouped, n_shards)[together]
    filled, plan = [0] * n_shards, []
    for r, s in zip(parts, shards.tolist()):
        plan.append((r["_item"], r["_piece"], s, filled[s]))
        filled[s] += r["_rows"]
    plan = F.broadcast(spark.createDataFrame(plan, "_item int, _piece int, shard int, _from long"))
    order = Window.partitionBy("_item", "_piece").orderBy("_key", "_group")
    return (units(rows).withColumn("_nth", F.row_number().over(order)).join(plan, ["_item", "_piece"])
            .withColumn("slot", F.col("_from") + F.col("_nth") - 1)
            .select("row", "shard", "slot"))
