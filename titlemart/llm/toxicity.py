"""Toxic texts, found by a weighted lexicon.

The lexicon is learned from labelled texts: words and beginnings of words that
stand in toxic texts far more often than chance allows. Texts are folded first,
so that letters replaced by look-alikes or digits still match. One
Aho-Corasick automaton finds all terms, and the phrases in which a term is
harmless. The weights found, with and without regard to the text's length, give
a score from 0 to 1.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts of each class to learn from, at most.
TOXIC_TEXTS, OTHER_TEXTS = 1_500, 3_000
# A term's log-likelihood ratio against chance, at least. With a million candidate terms, chance alone reaches it once in ten times.
EVIDENCE = 16.0
SHORTEST = 4
THRESHOLD = 0.3
# Cyrillic and Greek letters, and digits, with the Latin letters they stand in for.
LOOK_ALIKES = dict(zip("авсԁеһіјкӏмпорԛѕтуѵԝхαβεικνορτυχ0134578", "abcdehijklmnopqstyvwxabeikvoptuxoieastb"))
EXCEPTIONS = ("trash can", "trash cans", "trash bin", "trash collection", "clown fish", "circus clown", "idiot proof", "stupid simple")


class _Fold(dict):
    """For str.translate: small Latin letters for capitals, wide forms and look-alikes, blanks for all but letters."""

    def __missing__(self, code: int) -> str:
        c = unicodedata.normalize("NFKC", chr(code)).lower()
        folded = "".join(LOOK_ALIKES.get(x, x) for x in c)
        self[code] = folded if folded.isalnum() else "" if unicodedata.category(chr(code)) in ("Cf", "Mn") else " "
        return self[code]


_FOLD = _Fold()


def folded(text: str | None) -> list[str]:
    """The words of a text in folded form. Invisible characters inside a word vanish."""
    return (text or "").translate(_FOLD).split()


@dataclass
class Lexicon:
    """Weighted terms, padded by blanks where a word begins or ends, harmless phrases, and how to score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    scale: tuple[float, float, float] = (-3.0, 1.0, 1.0)
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def weight(self, words: list[str]) -> float:
        """The sum of the weights of all terms found outside harmless phrases."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                self._automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {' '.join(folded(phrase))} ", (len(phrase) + 2, None))
            self._automaton.make_automaton()
        found = [(end - n + 1, end, w) for end, (n, w) in self._automaton.iter(f" {' '.join(words)} ")] if words else []
        harmless = [(a, b) for a, b, w in found if w is None]
        return sum(w for a, b, w in found if w is not None and not any(x <= a and b <= y for x, y in harmless))

    def features(self, text: str | None) -> tuple[float, float]:
        """The weight found, and the weight for each hundred words, both damped."""
        words = folded(text)
        weight = self.weight(words)
        return float(np.log1p(weight)), float(np.log1p(100 * weight / (len(words) + 20)))

    def score(self, text: str | None) -> float:
        a, b, c = self.scale
        x, y = self.features(text)
        return float(1 / (1 + np.exp(-(a + b * x + c * y))))


def learn_terms(toxic: list[str], other: list[str]) -> dict[str, float]:
    """Terms with weights. A term's evidence is the number of different pairs
    of a word with the one before it, so that copies of one text count once."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    sizes = []
    for texts, count in zip((toxic, other), seen):
        pairs: set[int] = set()
        for text in texts:
            words = folded(text)
            for previous, word in zip(["", *words], words):
                if (pair := hash((previous, word))) in pairs:
                    continue
                pairs.add(pair)
                if len(word) >= SHORTEST:
                    for term in (f" {word} ", *(f" {word[:n]}" for n in range(SHORTEST, min(len(word), 12) + 1))):
                        if count is seen[0] or term in seen[0]:
                            count[term] += 1
        sizes.append(len(pairs) + 1)
    share = sizes[0] / sum(sizes)

    def evidence(term: str) -> float:
        k, c = seen[0][term], seen[1][term]
        if k < 3 or c > 0.05 * k:
            return 0.0
        return k * np.log(k / (k + c) / share) + (c * np.log(c / (k + c) / (1 - share)) if c else 0.0)

    good = {t for t in seen[0] if evidence(t) > EVIDENCE}
    # Of beginnings that say the same, such as "idi", "idio" and "idiot", the longest; of longer and rarer ones, none.
    terms: dict[str, float] = {}
    for term in sorted(good, key=len):
        if any(term[:n] in good and seen[0][term] < 0.9 * seen[0][term[:n]] for n in range(SHORTEST + 1, len(term))):
            continue
        for n in range(SHORTEST + 1, len(term)):
            terms.pop(term[:n], None)
        k, c = seen[0][term], seen[1][term]
        terms[term] = float(np.log((k + 0.5) / sizes[0]) - np.log((c + 0.5) / sizes[1]))
    return terms


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   toxic_texts: int = TOXIC_TEXTS, other_texts: int = OTHER_TEXTS) -> DataFrame:
    """(text, toxic) to learn from: of each class, so many of the labelled
    documents, drawn by a hash of their ids. Only ids are joined and sorted; the
    texts of the ids drawn are then picked out where they lie. Of rows with one
    id, the least text counts.
    """
    known = labels.select(key, toxic).distinct().join(docs.select(key), key, "left_semi")
    draw = lambda label, n: known.where(F.col(toxic) == label).orderBy(F.xxhash64(key), key).limit(n)
    drawn = F.broadcast(draw(1, toxic_texts).unionByName(draw(0, other_texts)))  # at most the two numbers together
    return docs.select(key, text).join(drawn, key).groupBy(key, toxic).agg(F.min(text).alias(text)).select(text, toxic)


def learn_lexicon(labelled: DataFrame, text: str = "text", toxic: str = "toxic", toxic_texts: int = TOXIC_TEXTS,
                  other_texts: int = OTHER_TEXTS) -> Lexicon:
    """A lexicon from labelled texts (1 toxic, 0 not; other labels are left
    out). Of more than ``toxic_texts`` and ``other_texts``, it learns from that
    many, drawn by hash. Without toxic texts it has no terms, and all scores are low.
    """
    draw = lambda label, n: [r[0] for r in labelled.where((F.col(toxic) == label) & F.col(text).isNotNull())
                             .select(text).orderBy(F.xxhash64(text)).limit(n).collect()]
    bad, good = draw(1, toxic_texts), draw(0, other_texts)
    lexicon = Lexicon(learn_terms(bad, good) if bad else {})
    if not lexicon.terms:
        return lexicon
    x = np.array([(1.0, *lexicon.features(t)) for t in bad + good])
    y = np.repeat([1.0, 0.0], [len(bad), len(good)])
    balance = np.where(y == 1, 0.5 / len(bad), 0.5 / max(len(good), 1)) * 1_000
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (balance * (y - p)) - np.array([0.1, 1.0, 1.0]) * w
        w += np.linalg.solve((x * (balance * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1.0, 1.0]), slope)
    lexicon.scale = tuple(w.tolist())
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, replacing a column of that name. NULL and empty texts get the score of texts without a term."""
    given = docs.drop("score")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([lexicon.score(t.as_py()) for t in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return given.mapInArrow(each, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in given.schema) + "score double")
