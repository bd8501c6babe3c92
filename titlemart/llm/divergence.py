"""How far the sources of a language differ in their words.

Each source has a smoothed share for each of its language's words; two sources
lie apart by the sum of the absolute differences. Most sources lack most words,
so the differences are found as a sparse product, row by row: a source goes
through its words, looks each up in an index from words to the sources that have
them, and adds what it finds to one dense row with a place for every peer. Only
these rows leave a task, never pairs of index entries. A word that a source lacks still
has a small share there, the source's baseline. The rows therefore start from the
sums against the baselines and are corrected where both sources have a word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlemart.llm.stored import stored
from titlemart.operators.ranking import top_n_per_group

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # in UTF-8: letters, and all beyond ASCII
BREAK = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
PIECE = 1 << 20  # bytes of a text looked at together
HELD = 200_000  # counts that a task holds before it passes them on
LEAST_DOCS = 30
SCALE = 1_000_000_000
SMOOTHING = 5
TOP_TERMS = 50
ENTRIES = 100_000  # of the index, in one task
RETURNED = 2_000_000  # distances, from one task


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, piece by piece; A to Z in lower case."""
    at = 0
    while at < len(text):
        gap = BREAK.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text[at:end].lower())
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) from ``docs`` (lang, source, text): how often
    a term occurs, and in how many rows. A group's term may have several rows, to be added up."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def passed_on(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, rows) in held.items():
            columns = ([lang] * len(uses), [source] * len(uses), [t.decode("utf-8", "replace") for t in uses], uses.values(), map(rows.get, uses))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        held.clear()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter(), Counter())), 0  # per group: uses of each term, and rows with it
        for batch in batches:
            groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for group, text in zip(groups, batch.column("text").cast(pa.binary())):
                uses, rows = held[group]
                size -= len(uses)
                found = set()
                for piece in terms(text.as_py()):
                    uses.update(piece)
                    found.update(piece)
                rows.update(found)
                size += len(uses)
                if size > HELD:
                    yield from passed_on(held)
                    size = 0
        yield from passed_on(held)

    return docs.select("lang", "source", "text").mapInArrow(each, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, kept: Column) -> Column:
    """1 + floor(10^9 * (n + SMOOTHING) / (total + SMOOTHING * kept)), exact: long
    division, three digits at a time, fits 64 bits up to 9 * 10^15 terms."""
    rest, total = (n + SMOOTHING).cast("long"), (total + SMOOTHING * kept).cast("long")
    whole = F.lit(0).cast("long")
    for _ in range(3):
        whole, rest = whole * 1000 + F.call_function("div", rest * 1000, total), rest * 1000 % total
    return whole + 1


def distances(uses: pd.DataFrame, baselines: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each peer in ``rows`` one dense row over all peers, from ``uses``
    (term, peer, share), which holds each term and peer once, and the peers'
    ``baselines``. The rows a and b hold at [b] and [a], added up, the sum of
    the absolute differences over all terms that a or b has, and for terms that both have,
    once too often the difference of the baselines, taken off here."""
    uses = uses.sort_values(["term", "peer"])
    term, peer, p = (uses[c].to_numpy(np.int64) for c in ("term", "peer", "share"))
    until = np.searchsorted(term, term, side="right")  # where the index entries of a use's term end
    by_peer = np.argsort(peer, kind="stable")
    starts = np.searchsorted(peer[by_peer], np.arange(len(baselines) + 1))
    for a in rows:
        own = by_peer[starts[a]:starts[a + 1]]
        values = np.sort(p[own])
        sums = np.append(0, values.cumsum())
        below = np.searchsorted(values, baselines)
        row = baselines * (2 * below - len(own)) + sums[-1] - 2 * sums[below]
        # The entries after its own in each of its terms' lists: peers that come later.
        lengths = until[own] - own - 1
        at = np.repeat(own + 1 - (lengths.cumsum() - lengths), lengths) + np.arange(lengths.sum())
        b, mine = peer[at], np.repeat(p[own], lengths)
        np.add.at(row, b, abs(mine - p[at]) - abs(mine - baselines[b]) - abs(p[at] - baselines[a]) + abs(baselines[a] - baselines[b]))
        yield a, row


def audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = LEAST_DOCS,
          top: int = TOP_TERMS, entries: int = ENTRIES, returned: int = RETURNED) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` ranks the other sources of the language by distance. Part
    ``term`` ranks the ``top`` terms whose share exceeds their share in the whole
    language. Only terms in at least ``least_docs`` rows of a language count.
    NULL texts, languages and sources are read as empty ones. A language without
    such terms has distances of 0. Ties go to the smaller item in byte order.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    index = stored(term_counts(rows).repartition("lang", "term")
                   .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                   .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                                F.collect_list(F.struct("source", "n")).alias("uses"))
                   .where(F.col("docs") >= least_docs).withColumn("id", F.monotonically_increasing_id()), "term-index")
    uses = index.select("lang", "term", "id", F.col("n").alias("n_lang"), F.inline("uses"))
    known = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("terms"))
    language = index.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_total"), F.sum(F.size("uses")).alias("_uses"))
    in_lang = Window.partitionBy("lang")
    peers = rows.select("lang", "source").distinct().join(known, ["lang", "source"], "left").join(language, "lang", "left").fillna(0)
    peers = stored(peers.withColumns({
        "peer": F.row_number().over(in_lang.orderBy("source")) - 1,
        "baseline": F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0),
        # Tasks of a language: blocks of terms, and slices of rows so that what a task returns stays small.
        "blocks": F.greatest(F.ceil(F.col("_uses") / entries), F.lit(1)).cast("int"),
        "slices": F.ceil(F.pow(F.count(F.lit(1)).over(in_lang), 2) / returned).cast("int")}), "peers")

    shares = uses.join(peers, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("kept")))
    each_slice = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    entry = shares.select("lang", F.pmod(F.hash("id"), F.col("blocks")).alias("block"), each_slice, F.col("id").alias("term"), "peer", "share")
    peer = (peers.select("lang", "peer", "baseline", "slices", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
            .select("lang", "block", each_slice, F.col("peer").alias("nth"), "baseline", "slices"))

    def of_block(key: tuple, entries: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        peers = peers.sort_values("nth")
        found = list(distances(entries, peers["baseline"].to_numpy(np.int64), np.arange(key[2], len(peers), peers["slices"].iloc[0])))
        n = len(peers)
        return pd.DataFrame({"lang": key[0], "a": np.repeat([a for a, _ in found], n), "b": np.tile(np.arange(n), len(found)),
                             "value": np.concatenate([row for _, row in found] or [np.zeros(0, int)])})

    keys = ["lang", "block", "slice"]
    partial = entry.groupBy(*keys).cogroup(peer.groupBy(*keys)).applyInPandas(of_block, "lang string, a int, b int, value long")
    summed = (partial.where("a <> b").groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
              .agg(F.sum("value").alias("value")))
    side = lambda c: peers.select("lang", F.col("peer").alias(c), F.struct("source", "baseline", "terms", "kept").alias(f"_{c}"))
    # Terms that neither has differ by the baselines.
    neither = F.abs(F.col("_a.baseline") - F.col("_b.baseline")) * (F.col("_a.kept") - F.col("_a.terms") - F.col("_b.terms"))
    both = summed.join(side("a"), ["lang", "a"]).join(side("b"), ["lang", "b"]).select(
        "lang", (F.col("value") + neither).alias("value"),
        F.explode(F.array(F.struct(F.col("_a.source").alias("source"), F.col("_b.source").alias("item")),
                          F.struct(F.col("_b.source").alias("source"), F.col("_a.source").alias("item")))).alias("_pair"))
    order = [F.col("value").desc(), F.col("item").asc()]
    pairs = both.select("lang", "_pair.source", F.lit("pair").alias("part"), "_pair.item", "value").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    more = F.col("share") - share(F.col("n_lang"), F.col("lang_total"), F.col("kept"))
    words = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).where("value > 0")
    return pairs.unionByName(top_n_per_group(words, ["lang", "source"], order, top))
