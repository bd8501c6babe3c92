"""The language of a text, told by the letter groups it shares with known texts.

A text's blended spectrum is the set of groups of one, two and three letters
that occur in it; white space, digits and signs count as one space. The kernel
of two texts is the number of groups that both have, divided by the root of the
product of their numbers of groups. Kernel ridge regression learns one score for
each language against all others. It is solved over a few landmark texts
(Nyström's method), so a text is scored by its kernels with the landmarks: two
matrix products for a whole batch of texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemart.llm.stored import stored
from titlemart.operators.ranking import top_n, top_n_per_group

LANGUAGES = 100
TEXTS = 300  # learned from, of each language
LANDMARKS = 256  # of all languages
RIDGE = 1e-3
CODES = 64
GROUPS = CODES + CODES**2 + CODES**3
PIECE = 1 << 20  # letters looked at together
BATCH = 64  # texts scored together
UNKNOWN = "und"


@functools.cache
def _code_table() -> np.ndarray:
    """A code for each code point: 0 for all but letters, 1 to 26 for a to z,
    and the rest in turn for all others, so that neighbours in an alphabet differ."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    table = np.where(letter, 27 + points % (CODES - 27), 0)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table.astype(np.uint8)


def letter_codes(text: str | None) -> np.ndarray:
    """The text's letters as codes, with one 0 between words and at both ends."""
    text = text or ""
    pieces = [_code_table()[np.frombuffer(text[i:i + PIECE].lower().encode("utf-32-le"), np.uint32)]
              for i in range(0, len(text), PIECE)]
    codes = np.concatenate([np.zeros(1, np.uint8), *pieces, np.zeros(1, np.uint8)])
    return codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]


def spectrum(codes: np.ndarray) -> np.ndarray:
    """Which of all groups of one to three codes occur."""
    present = np.zeros(GROUPS, bool)
    for i in range(0, len(codes), PIECE):
        c = codes[i:i + PIECE + 2].astype(np.int32)
        pairs = c[:-1] * CODES + c[1:]
        present[c] = True
        present[CODES + pairs] = True
        present[CODES + CODES**2 + pairs[:-1] * CODES + c[2:]] = True
    return present


@dataclass
class Landmarks:
    """Spectra of known texts, kept for the groups that any of them has."""

    groups: np.ndarray
    spectra: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spectra: np.ndarray) -> Landmarks:
        groups = np.flatnonzero(spectra.any(axis=0))
        return cls(groups, spectra[:, groups], spectra.sum(axis=1))

    def kernels(self, texts: list[np.ndarray]) -> np.ndarray:
        """(texts, landmarks): the kernel of each text, given as codes, with each landmark."""
        shared, sizes = np.empty((len(texts), len(self.groups)), np.float32), np.empty(len(texts))
        for i, codes in enumerate(texts):
            present = spectrum(codes)
            shared[i], sizes[i] = present[self.groups], np.count_nonzero(present)
        return shared @ self.spectra.T.astype(np.float32) / np.sqrt(np.outer(sizes, self.sizes))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """A language and a score from 0 to 1 for each text."""
        codes = [letter_codes(t) for t in texts]
        lettered = [i for i, c in enumerate(codes) if len(c) > 2]
        found = [(UNKNOWN, 0.0)] * len(texts)
        if self.languages and lettered:
            margins = self.landmarks.kernels([codes[i] for i in lettered]) @ self.weights
            scores = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
            for i, best, score in zip(lettered, margins.argmax(axis=1), scores.tolist()):
                found[i] = self.languages[best], score
        return found


def _column(rows: DataFrame, text: str, per_batch, name: str, kind: pa.DataType, sql: str) -> DataFrame:
    """``rows`` with a column computed from the texts of a few rows at a time."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, BATCH):
                batch = whole.slice(i, BATCH)
                made = pa.array(per_batch(batch.column(text).to_pylist()), kind)
                yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, name])

    return rows.mapInArrow(each, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema) + f"{name} {sql}")


def known_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                languages: int = LANGUAGES, texts: int = TEXTS) -> DataFrame:
    """(lang, nth, text) to learn from: of the ``languages`` with most
    documents, ``texts`` documents each, drawn by a hash of their ids. Only ids
    are sorted; the texts of those drawn are then picked out where they lie. Of
    rows with one id and language, the least text counts.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND _key IS NOT NULL")
    most = top_n(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_n")), [F.col("_n").desc(), F.col("lang").asc()], languages)
    # Of a language with very many documents, only ids with low hashes are sorted: some four times as many as needed.
    low = F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) * F.col("_n") <= F.lit(texts * 4 << 30)
    ids = rows.where("text IS NOT NULL").join(F.broadcast(most.drop("rank")), "lang").where(low).select("_key", "lang").distinct()
    drawn = top_n_per_group(ids, ["lang"], [F.pmod(F.xxhash64("_key"), F.lit(1 << 30)), F.col("_key")], texts, "nth")
    # At most ``languages`` times ``texts`` ids.
    return (rows.join(F.broadcast(drawn), ["_key", "lang"]).groupBy("_key", "lang", "nth").agg(F.min("text").alias("text"))
            .select("lang", "nth", "text"))


def learn_languages(known: DataFrame, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """A model from texts as ``known_texts`` gives them. The landmarks are dealt
    evenly to the languages. The driver gets spectra of landmarks (33 KB each) and
    kernels of the other texts, never a text. Texts without letters teach nothing;
    without texts, the model knows no language."""
    known = stored(known.where(F.col("text").rlike(r"\p{L}")), "known-texts")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([])
    packed = lambda texts: [np.packbits(spectrum(letter_codes(t))).tobytes() for t in texts]
    chosen = top_n_per_group(known, ["lang"], [F.col("nth")], max(1, landmarks // len(languages)), "nth")
    spectra = [np.unpackbits(np.frombuffer(r["spectrum"], np.uint8), count=GROUPS).astype(bool)
               for r in _column(chosen, "text", packed, "spectrum", pa.binary(), "binary").select("spectrum").collect()]
    marks = Landmarks.of(np.array(spectra))
    kernels = lambda texts: marks.kernels([letter_codes(t) for t in texts]).tolist()
    rows = _column(known, "text", kernels, "kernels", pa.list_(pa.float64()), "array<double>").select("lang", "kernels").collect()
    k = np.array([r["kernels"] for r in rows])
    wanted = np.where(np.array([r["lang"] for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    among = marks.spectra.astype(float) @ marks.spectra.T / np.sqrt(np.outer(marks.sizes, marks.sizes))
    weights = np.linalg.lstsq(k.T @ k + ridge * len(k) * among, k.T @ wanted, rcond=None)[0]
    return LanguageModel(languages, marks, weights)


def tell_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), replacing columns of
    these names. NULL texts and texts without a letter get ``und`` and 0."""
    predict = lambda texts: [{"lang_pred": lang, "score": score} for lang, score in model.predict(texts)]
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
    given = docs.drop("lang_pred", "score", "_told")
    told = _column(given, text, predict, "_told", kind, "struct<lang_pred: string, score: double>")
    return told.select(*given.columns, "_told.lang_pred", "_told.score")
