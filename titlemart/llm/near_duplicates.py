"""Documents whose sets of word shingles are nearly the same.

Two sets link when they share 80 % of their union. The join is exact:

* Equal sets are one from the start.
* Each set's shingles are put in one order for the whole corpus, frequent ones
  last. Two linked sets share a shingle among the first fifth of both, so only
  those go into the index, with their places in that order.
* In the list of a shingle, sets stand in blocks of one size, by place. What comes
  before a place is not shared in the list of the first shingle that two sets share. So the
  place bounds what they can share at all, and ends a block, or the list, early.
* Each set has a bitmap with about one bit for each shingle. Two bitmaps bound
  the shingles in which their sets differ from below, so most pairs in a list
  are ruled out without a look at the sets.
* Sets that the rest connects, directly or through others, form a group; only
  within groups sets are compared. A group's own index counts what a set shares
  with every other. For a set similar to the one before it, these counts are
  derived from that one's, by the shingles in which the two differ.

Long lists and large groups are compared in pairs of parts, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemart.llm.shingles import mixed, shingle_sets
from titlemart.llm.stored import checkpointed, stored
from titlemart.operators.graph import membership_components
from titlemart.operators.lookup import join_by_key

PERCENT = 80
SLOTS = 1 << 22
# A shingle counts as frequent if a task meets it this often.
FREQUENT = 8
MOST_FREQUENT = 1 << 20
BLOCK = 500  # sets of a group, or of a list, in one part
SLICE = 500  # texts hashed at a time


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for i in range(0, len(column), SLICE):
        yield from shingle_sets(column.slice(i, SLICE))


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    total = mixed(shingles + np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].astype(np.int64))


def prefix_length(n: int) -> int:
    """How many of n ordered shingles must be looked at to meet every linked set."""
    return n - -(-PERCENT * n // 100) + 1 if n else 0


def bitmap(shingles: np.ndarray) -> bytes:
    """For each of some slots (a power of two, at least as many as shingles), whether it holds an odd number of them."""
    bits = 1 << max(6, (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def may_link(n: int, a: int, a_bits: int, m: int, b: int, b_bits: int) -> bool:
    """Whether sets of n <= m shingles with these bitmaps could link. Linked sets differ in a ninth of their sizes' sum at most."""
    if PERCENT * m > 100 * n:
        return False
    while b_bits > a_bits:
        b_bits //= 2
        b = (b >> b_bits) ^ (b & ((1 << b_bits) - 1))
    return (100 + PERCENT) * (a ^ b).bit_count() <= (100 - PERCENT) * (n + m)


def frequent_slots(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Hash slots of frequent shingles with their counts, and the number of all
    shingles. A slot is listed only if it holds a millionth of them or more, so
    the list is bounded. It decides the order of the index, not the result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.int32)
        for batch in batches:
            for shingles in _sets(batch.column(0)):
                slots[(shingles % np.uint64(SLOTS)).astype(np.int64)] += 1
        often = np.flatnonzero(slots >= FREQUENT)
        yield pa.RecordBatch.from_pydict({"slot": np.append(often, -1), "n": np.append(slots[often], slots.sum()).astype(np.int64)})

    counts = checkpointed(docs.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")))
    total = (counts.where("slot < 0").first() or (0, 0))[1]
    rows = counts.where((F.col("slot") >= 0) & (F.col("n") * MOST_FREQUENT >= total)).toArrow()
    return rows["slot"].to_numpy(), rows["n"].to_numpy(), total


def _index(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """A row (id, n, set) for each document, with the set's bitmap where a task
    meets it first, and index entries: rows with the part of the index and its
    packed (shingle, set, place) entries."""
    slots, counts, total = frequent_slots(docs, text)
    names = ["id", "n", "set", "part", "packed"]
    parts = max(32, total // 10_000_000)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.zeros(SLOTS, np.int64)
        rank[slots] = counts
        known: set[int] = set()
        for batch in batches:
            ids, sizes, bits, tokens, owners, places = [], [], [], [], [], []
            for shingles in _sets(batch.column("text")):
                sizes.append(len(shingles))
                ids.append(name := set_id(shingles) if len(shingles) else None)
                new = name is not None and name not in known
                bits.append(bitmap(shingles) if new else None)
                if new:
                    known.add(name)
                    order = np.argsort(rank[(shingles % np.uint64(SLOTS)).astype(np.int64)], kind="stable")
                    tokens.append(shingles[order[:prefix_length(len(shingles))]].view(np.int64))
                    owners.append(np.full(len(tokens[-1]), name, np.int64))
                    places.append(np.arange(len(tokens[-1])))
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.nulls(n, pa.int64()),
                 pa.array(bits, pa.binary())], names)
            if tokens:
                pairs = np.stack([np.concatenate(c) for c in (tokens, owners, places)], axis=1)
                part = (pairs[:, 0].view(np.uint64) // np.uint64(SLOTS) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                filled, starts = np.unique(part[order], return_index=True)
                blobs = [p.tobytes() for p in np.split(pairs[order], starts[1:])]
                n = len(blobs)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(filled),
                     pa.array(blobs, pa.binary())], names)

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(each, "id long, n long, set long, part long, packed binary"), "near-duplicates"), parts


def _lists(entries: DataFrame, parts: int) -> DataFrame:
    """(set, list, place) for all lists of two sets or more. Of lists with the
    same sets one is kept, that of the first shingle: all their places in it are lowest."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = [np.frombuffer(b.as_py(), np.int64).reshape(-1, 3) for batch in batches for b in batch.column("packed")]
        if not blobs:
            return
        pairs = np.concatenate(blobs)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.append(True, (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1))]
        starts = np.flatnonzero(np.append(True, pairs[1:, 0] != pairs[:-1, 0]))
        lengths = np.diff(np.append(starts, len(pairs)))
        names = np.add.reduceat(mixed(pairs[:, 1].view(np.uint64)), starts)  # by the sets in a list
        by_name = np.lexsort((pairs[starts, 2], names))
        first = by_name[np.append(True, names[by_name][1:] != names[by_name][:-1])]
        first = first[lengths[first] > 1]
        rows = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[first], lengths[first])] or [np.zeros(0, int)])
        yield pa.RecordBatch.from_pydict({"set": pairs[rows, 1], "list": np.repeat(names[first].view(np.int64), lengths[first]),
                                          "place": pairs[rows, 2]})

    return (entries.repartition(parts, "part").select("packed").mapInArrow(each, "set long, list long, place long")
            .groupBy("set", "list").agg(F.min("place").alias("place")))


def in_parts(members: DataFrame, group: str, block: int) -> DataFrame:
    """``members`` (set and further columns) with ``i`` and ``j``: a group of more
    than ``block`` sets is cut into parts, and any two of its sets meet in the rows of one (group, i, j)."""
    parts = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_parts")).where("_parts > 1")
    own, other = F.pmod(F.hash("set"), F.col("_parts")), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    return (join_by_key(members, parts, group).fillna(1, ["_parts"]).withColumn("_own", own).withColumn("_other", other)
            .where("_parts = 1 OR _own <> _other").select(*members.columns, F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j")))


def _likely_links(lists: DataFrame, sets: DataFrame, block: int) -> DataFrame:
    """(set, link): sets that pairs which may link connect within a task have
    the same ``link``, the id of one of them."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while (up := root.setdefault(x, x)) != x:
                root[x] = x = root[up]
            return x

        def compare(members: list[tuple]) -> None:
            members.sort()
            ends = [0] * len(members)  # where the sets of one size end
            for i in range(len(members) - 1, -1, -1):
                ends[i] = ends[i + 1] if i + 1 < len(members) and members[i + 1][0] == members[i][0] else i + 1
            for i, (n, p, x, a, a_bits) in enumerate(members):
                own, k = find(x), i + 1
                while k < len(members):
                    m, q, y, b, b_bits = members[k]
                    needed = PERCENT * (n + m)
                    if (100 + PERCENT) * (n - p) < needed:
                        break  # all further sets are at least as large
                    if (100 + PERCENT) * (m - q) < needed:
                        k = ends[k]  # all further sets of this size have later places
                        continue
                    if root.get(y) != own and may_link(n, a, a_bits, m, b, b_bits) and find(y) != own:
                        root[find(y)] = own
                    k += 1

        now, members = None, []
        for batch in batches:  # sorted by list
            for *name, place, x, n, bits in zip(*(batch.column(c).to_pylist() for c in ("list", "i", "j", "place", "set", "n", "bits"))):
                if name != now:
                    compare(members)
                    now, members = name, []
                members.append((n, place, x, int.from_bytes(bits, "little"), 8 * len(bits)))
        compare(members)
        joined = [(x, find(x)) for x in list(root)]
        large = {r for x, r in joined if x != r}
        joined = [(x, r) for x, r in joined if r in large]
        yield pa.RecordBatch.from_pydict({"set": pa.array([x for x, _ in joined], pa.int64()),
                                          "link": pa.array([r for _, r in joined], pa.int64())})

    return (in_parts(lists, "list", block).join(sets.select("set", "n", "bits"), "set").repartition("list", "i", "j")
            .sortWithinPartitions("list", "i", "j").mapInArrow(each, "set long, link long"))


def linked_sets(names: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """(name, name of its group) for all sets that link with another, directly or through others."""
    order = np.lexsort((names, [len(s) for s in sets]))
    names, sets = names[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[by_token], owners[by_token]

    def holders(shingles: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each set holds."""
        a, b = np.searchsorted(tokens, shingles), np.searchsorted(tokens, shingles, "right")
        n = b - a
        at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(owners[at], minlength=len(sets))

    group = np.arange(len(sets))
    shared, last = np.zeros(len(sets), np.int64), tokens[:0]
    for i, own in enumerate(sets):
        added, gone = np.setdiff1d(own, last, assume_unique=True), np.setdiff1d(last, own, assume_unique=True)
        shared = shared + holders(added) - holders(gone) if len(added) + len(gone) < len(own) else holders(own)
        last = own
        union = sizes + sizes[i] - shared
        for j in np.flatnonzero((100 * shared >= PERCENT * union) & (group != group[i])):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
    many = np.bincount(group, minlength=len(sets))[group] > 1
    return list(zip(names[many].tolist(), names[group[many]].tolist()))


def _compare(members: DataFrame) -> DataFrame:
    """(set, link): linked sets among the rows (text, set) of each group have the same ``link``."""

    def each(table: pa.Table) -> pa.Table:
        sets = {}
        for name, shingles in zip(table["set"].to_pylist(), _sets(table["text"].combine_chunks())):
            if len(shingles) and set_id(shingles) == name:  # else another text under the same id
                sets[name] = shingles
        links = linked_sets(np.array(list(sets), np.int64), list(sets.values())) if len(sets) > 1 else []
        return pa.table({"set": pa.array([x for x, _ in links], pa.int64()), "link": pa.array([r for _, r in links], pa.int64())})

    return members.groupBy("group", "i", "j").applyInArrow(each, "set long, link long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of ``docs``:
    the size of its shingle set and the smallest id that links reach, its own
    included. NULL, empty and blank texts link with nothing. Rows with a NULL
    id take part, but name no component.
    """
    rows, parts = _index(docs, key, text)
    lists = _lists(rows.where(F.col("part").isNotNull()), parts)
    found = rows.where(F.col("part").isNull()).select("id", "n", "set")
    copies = found.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("id").alias("first"))
    sets = rows.where(F.col("part").isNull() & F.col("packed").isNotNull()).select("set", "n", F.col("packed").alias("bits"))
    likely = stored(_likely_links(lists, sets.dropDuplicates(["set"]), block), "likely-links")
    grouped = stored(membership_components(likely, "set", "link").withColumnRenamed("component", "group"), "groups")
    members = in_parts(grouped, "group", block).join(copies, "set")
    texts = docs.select(F.col(key).cast("long").alias("first"), F.col(text).alias("text"))
    links = stored(_compare(texts.join(members, "first").select("text", "set", "group", "i", "j")), "links")
    joined = membership_components(links, "set", "link")
    least = joined.join(copies, "set").groupBy("component").agg(F.min("first").alias("least"))
    named = stored(join_by_key(joined, least, "component", "inner").select("set", "least"), "components")
    named = copies.join(named, "set", "left").select("set", F.coalesce("least", "first").alias("least"))
    return join_by_key(found, named, "set").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with
    the smallest id; a row repeated under this id stays once. Rows with a NULL
    id cannot be told apart and all stay."""
    first = near_duplicates(docs, key, text).where(F.col(key) == F.col("component_id")).select(key).distinct()
    kept = docs.join(first, key, "left_semi").dropDuplicates([key, text])
    return kept.unionByName(docs.where(F.col(key).isNull())).select(*docs.columns)
