"""A mix of sources with exact target weights, dealt to output shards.

Each source's documents form one stream of words, in an order drawn by hash,
which is cut into blocks of equal length. A source gives as many blocks as its
target asks for; a source with a target above its size gives its blocks more
than once. A tree splits the sources' block quotas among the output shards: at
each node a multivariate hypergeometric draw says how many blocks of each
source go left and right, so that every shard holds a fair random mix and the
quotas are met exactly. Shards take their blocks one after another from the
stream, so they share none, and shuffle them. As the documents already stand in
a random order, this is a fair draw too, and it keeps them whole: each source
cuts one document at most, where its quota ends.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WEIGHTS = (5, 2, 1)
REPEATS = 3
LARGEST_BROADCAST = 100_000  # sources
DOCS_IN_BUCKET = 2_000
PARTS = 16


def n_words(text: str):
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[float], repeats: int = REPEATS) -> list[float]:
    """Words to take from each source: all words shared out by weight. No
    source gives more than ``repeats`` times its size; what it cannot give is
    shared among the others by weight."""
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free -= full
    return targets


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """(n_shards, sources): blocks of each source for each shard. Columns sum
    to ``quotas`` and rows to equal totals (at most one apart)."""
    if n_shards == 1:
        return quotas[None, :]
    left = n_shards // 2
    first = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // n_shards, method="marginals")
    return np.vstack([split_quotas(first, left, rng), split_quotas(quotas - first, n_shards - left, rng)])


def _block_length(words: int, sources: int) -> int:
    """Blocks short enough that rounding to whole blocks costs half a percent of a source at most
    (of sources from 3,200 words), and so long that all sources together give fewer than the 10^9 that a draw allows."""
    return max(16, min(1024, words // 200), ceil(REPEATS * words * sources / 8e8))


def _quota(target: float, words: int, length: int, n: int) -> int:
    """How many of a source's blocks come closest to ``target``; its last block may be short."""
    missing = n * length - words
    taken = lambda q: q * length - missing * (q // max(n, 1))
    start = int(target / length)
    return min(range(start, start + REPEATS + 2), key=lambda q: (q > REPEATS * n, abs(taken(q) - target)))


def block_plan(sizes: list[int], weights: tuple[float, ...], n_shards: int, seed: int) -> list[tuple]:
    """For each source, given its words: target, block length, number of blocks,
    blocks to give, and after how many of these each shard has its share."""
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    lengths = [_block_length(s, len(sizes)) for s in sizes]
    counts = [ceil(s / b) for s, b in zip(sizes, lengths)]
    quotas = np.array([_quota(*x) for x in zip(targets, sizes, lengths, counts)], np.int64)
    until = split_quotas(quotas, n_shards, np.random.default_rng(seed)).cumsum(axis=0).T.tolist() if len(sizes) else []
    return list(zip(targets, lengths, [max(n, 1) for n in counts], quotas.tolist(), until))


def _planned(docs: DataFrame, keep: list[str], source: str, key: str, text: str, weights: tuple[float, ...], n_shards: int,
             seed: int) -> DataFrame:
    """(doc, size, source_size, target, blocks), with the columns ``keep`` of ``docs`` in ``doc``."""
    spark = docs.sparkSession
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(source).alias("_source_name"), F.col(key).alias("_key"),
                       F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("_order"), n_words(text).alias("size"))
    per_source = sorted(rows.groupBy("_source_name").agg(F.sum("size"), F.count(F.lit(1))).collect(),
                        key=lambda r: (r[0] is None, r[0] or ""))
    plan = [(name, i, size, *given, ceil(n / DOCS_IN_BUCKET)) for i, ((name, size, n), given) in enumerate(
        zip(per_source, block_plan([r[1] for r in per_source], weights, n_shards, seed)))]
    plan = spark.createDataFrame(plan, "_name string, _source int, source_size long, target double, _length long, "
                                       "_n long, _quota long, _until array<long>, _buckets int")
    plan = F.broadcast(plan) if len(per_source) <= LARGEST_BROADCAST else plan
    rows = (rows.join(plan, F.col("_source_name").eqNullSafe(F.col("_name")))
            .withColumn("_bucket", F.pmod(F.col("_order"), F.col("_buckets"))))
    # A document's place in its source's stream: words of earlier buckets, then those before it in its bucket.
    ahead = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_source", "_bucket").agg(F.sum("size").alias("_sum"))
               .withColumn("_before", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).drop("_sum"))
    earlier = (Window.partitionBy("_source", "_bucket").orderBy("_order", "_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("_in", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .join(offsets, ["_source", "_bucket"]).withColumn("_at", F.col("_in") + F.col("_before")))
    blocks = F.expr("""
        flatten(transform(
          if(size > 0, sequence(_at div _length, (_at + size - 1) div _length), cast(array() as array<bigint>)),
          b -> transform(
            filter(sequence(0, 2), r -> b + r * _n < _quota),
            r -> named_struct(
              'start', greatest(b * _length - _at, 0),
              'words', least((b + 1) * _length, _at + size) - greatest(b * _length, _at),
              'pass', r,
              'shard', size(filter(_until, u -> u <= b + r * _n)),
              'place', xxhash64(_source, b, r)))))""".replace("sequence(0, 2)", f"sequence(0, {REPEATS - 1})"))
    return rows.select("doc", "size", "source_size", "target", blocks.alias("blocks"))


def mix_plan(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text",
             weights: tuple[float, ...] = WEIGHTS, n_shards: int = 16, seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``size`` (words), ``source_size``, ``target``,
    ``blocks`` and ``taken``, replacing columns of these names. ``blocks`` holds the parts of
    the document that the mix takes, as structs (start, words, pass, shard, place) with
    ``start`` counting words from 0, ``pass`` the repetition and ``place`` the random order
    within the shard; ``taken`` maps each shard to the words it takes from the document.

    Sources are ordered by code point, NULL last, and get ``weights`` in turn,
    repeating. Documents without words give no blocks. An empty table gives no
    rows. The plan depends on the rows and the seed only, not on partitions.
    """
    taken = F.expr("""map_from_entries(transform(array_distinct(blocks.shard), s -> struct(s,
                        aggregate(filter(blocks, b -> b.shard = s), 0L, (n, b) -> n + b.words))))""")
    made = ("size", "source_size", "target", "blocks")
    keep = [c for c in keep or docs.columns if c not in (*made, "taken")]
    return _planned(docs, keep, source, key, text, weights, n_shards, seed).select(
        *(F.col("doc")[c].alias(c) for c in keep), *made, taken.alias("taken"))


def mix_documents(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text",
                  weights: tuple[float, ...] = WEIGHTS, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """The mixed corpus with the columns of ``docs``, whatever their names: for each document and
    repetition that gives words one row, whose text is the whole document, or
    its beginning where the source's quota ends. Rows of a shard lie together in up to ``PARTS`` partitions, shuffled."""
    rows = (_planned(docs, docs.columns, source, key, text, weights, n_shards, seed)
            .withColumn("_pass", F.explode(F.array_distinct(F.col("blocks.pass"))))
            .withColumn("_blocks", F.expr("filter(blocks, b -> b.pass = _pass)"))
            .withColumn("_first", F.array_min("_blocks"))
            .withColumn("_taken", F.expr("aggregate(_blocks, 0L, (n, b) -> n + b.words)")))
    whole = F.col("doc")[text]
    words = F.regexp_extract_all(whole, F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    cut = F.trim(F.array_join(F.slice(words, F.lit(1), F.col("_taken").cast("int")), ""))
    mixed = F.when(F.col("_taken") < F.col("size"), cut).otherwise(whole)
    return (rows.repartition(F.col("_first.shard"), F.pmod("_first.place", F.lit(PARTS))).sortWithinPartitions("_first.shard", "_first.place")
            .select(*(mixed.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns)))
