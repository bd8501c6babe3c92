"""Passages of benchmark items found in documents.

Texts are compared as sequences of words: runs of digits, letters (A-Z lowered)
and all characters beyond ASCII. A window is 13 consecutive words of an item,
or the whole item if it has fewer. All windows go into one Aho-Corasick
automaton, which reads each document once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemart.llm.stored import stored

WIDTH = 13
# Bytes of benchmark text in one automaton, which every task holds; it takes some 100 times that memory
# when all windows differ. A larger benchmark is searched for in several passes.
LARGEST_BENCHMARK = 2_000_000
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, passages array<struct<first: int, last: int, start: int, end: int>>, items array<string>"
NAMES = ["n_words", "passages", "items"]


def folded(text: str | None) -> list[bytes]:
    """A text's words in UTF-8, with A-Z lowered."""
    return (text or "").encode().translate(_FOLD).split()


def _line(words: list[bytes]) -> str:
    """Words between blanks, each byte as one character (blanks stay single bytes)."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[str, str | None]], width: int = WIDTH) -> ahocorasick.Automaton | None:
    """An automaton over the windows of (id, text) items, with (window length,
    item ids) as values; None if no item has a word."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for name, text in items:
        words = folded(text)
        for i in range(max(len(words) - width, 0) + 1 if words else 0):
            part = words[i:i + width]
            windows.setdefault(_line(part), (len(part), set()))[1].add(name)
    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for window, value in windows.items():
        automaton.add_word(window, value)
    automaton.make_automaton()
    return automaton


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ranges of word numbers, as ranges that do not touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_windows(automaton: ahocorasick.Automaton | None, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """(words in the text, ranges of word numbers inside a window, ids of the items found)."""
    words = folded(text)
    ranges, items, seen, at = [], set(), 0, 0
    if automaton and words:
        line = _line(words)
        for end, (n, names) in automaton.iter(line):
            seen, at = seen + line.count(" ", at, end), end  # as many blanks as words before the window's last blank
            ranges.append((seen - n, seen))
            items |= names
    return len(words), merged(ranges), items


def _scan(docs: DataFrame, items: list[tuple[str, str | None]], text: str, keep: list[str], width: int,
          again: bool) -> DataFrame:
    passage = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")])

    def located(value: str, ranges: list[tuple[int, int]]) -> list[dict]:
        spans = [m.span() for m in _WORD.finditer(value)] if ranges else []
        return [{"first": a, "last": b - 1, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in ranges]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items, width)
        for batch in batches:
            counts, passages, names = [], [], []
            for i, value in enumerate(batch.column(text)):
                value = value.as_py()
                n, ranges, found = find_windows(automaton, value)
                if again:
                    ranges = merged(ranges + [(p["first"], p["last"] + 1) for p in batch.column("passages")[i].as_py()])
                    found |= set(batch.column("items")[i].as_py())
                counts.append(n)
                passages.append(located(value, ranges))
                names.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(counts, pa.int64()), pa.array(passages, pa.list_(passage)),
                 pa.array(names, pa.list_(pa.string()))], [*keep, *NAMES])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in keep)
    return docs.mapInArrow(each, kinds + FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", keep: list[str] | None = None, width: int = WIDTH,
                  largest: int = LARGEST_BENCHMARK) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``n_words``,
    ``passages`` (numbers of their first and last word, and start and end
    characters in the text) and ``items``, the sorted ids of the items found.

    NULL and blank texts have no words and no passages, nor do items without
    words match anything; items with a NULL id count under the id "". Columns
    of ``docs`` with the names of new ones are replaced.
    """
    keep = [c for c in docs.columns if c not in NAMES and (keep is None or c in keep)]
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    passes = ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / largest)
    docs = docs.select(*dict.fromkeys([*keep, text]))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i) if passes > 1 else items
        last = i == passes - 1
        docs = _scan(docs, [tuple(r) for r in part.collect()], text, keep if last else list(dict.fromkeys([*keep, text])),
                     width, again=i > 0)
        docs = docs if last else stored(docs, "passages")
    return docs


def n_hit():
    """Words inside a passage, from the columns of ``find_passages``."""
    return F.expr("aggregate(passages, 0L, (n, p) -> n + p.last - p.first + 1)")


def is_contaminated():
    """Whether a twentieth or more of a document's words lie inside passages."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents."""
    return find_passages(docs, benchmark).where(~is_contaminated()).select(*docs.columns)
