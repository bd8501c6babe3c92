"""Hashed word shingles of whole texts, for a batch of texts at once.

Words are runs of characters other than ASCII white space, with A-Z lowered.
A shingle is five consecutive words; a text with one to four words has one
shingle, the whole sequence. Each shingle becomes a 64-bit number, computed by
numpy over the batch's UTF-8 bytes without making a Python string per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WIDTH = 5
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A fixed random number for each byte value; capitals share those of small letters.
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    p = np.full(max(n, 1), _BASE, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range (an invertible mix)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts ``data[offsets[i]:offsets[i + 1]]``,
    and for each text the index of its first word (with the total at the end)."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]  # a text's first byte starts a word even without a space before it
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    at = np.flatnonzero(inside)
    lead = np.searchsorted(at, starts)
    lengths = np.diff(np.append(lead, len(at)))
    place = at - np.repeat(starts, lengths)
    values = _BYTE[data[at]] * _powers(int(place.max()) + 1)[place]
    return mixed(np.add.reduceat(values, lead)), first


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; empty for NULL, empty and blank texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return []
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    words, first = _word_hashes(data, offsets - offsets[0])
    weight = _powers(WIDTH + 1)[1:]
    runs = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
    for k in range(WIDTH):
        runs += words[k:len(words) - WIDTH + 1 + k] * weight[k] if len(runs) else runs
    runs = mixed(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WIDTH:
            out.append(np.unique(runs[a:b - WIDTH + 1]))
        elif b > a:
            short = (words[a:b] * weight[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([short], np.uint64)))
        else:
            out.append(runs[:0])
    return out
