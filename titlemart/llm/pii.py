"""Personal data in texts, found by labelers that vote.

Strict patterns give base spans, which always count. Looser patterns give more
candidates: addresses written out against harvesters, national phone numbers,
identity numbers and names. Three labelers vote on every candidate: its form, a
gazetteer, and the words before it. No one knows which candidates are right, so
expectation-maximisation estimates from the votes over the whole corpus how
reliable each labeler is. The resulting probabilities train a classifier, which
decides on the looser candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemart.llm.stored import stored

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "written_email", "local_phone", "id_number", "name"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WRITTEN = re.compile(r"[\w.+-]{1,64}\s?[(\[]\s?at\s?[)\]]\s?[\w-]{1,64}(?:\s?(?:\.|[(\[]\s?dot\s?[)\]])\s?[\w-]{1,64}){1,4}", re.I)
_LOCAL = re.compile(r"(?<![\w+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])")
_ID = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
# Common given names; a capitalised word after one is taken for a surname.
GIVEN_NAMES = ("Alexander Alice Andrea Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Charlotte Christine Claire Daniel David "
               "Elena Elizabeth Emily Emma Eva Francisco Hans Isabel James Jan Jean Jennifer Jessica John Jose Joseph Juan Julia Karen "
               "Klaus Laura Linda Lisa Louis Lucia Manuel Maria Marie Mark Martin Mary Michael Miguel Monika Nicolas Patricia Paul Peter "
               "Petra Pierre Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas William").split()
_NAME = re.compile(rf"\b(?:{'|'.join(GIVEN_NAMES)})\x20(?:[A-Z]\.\x20)?[A-Z][a-z]+\b")
# Endings of mail domains, and first digits of card numbers, that are in common use.
ENDINGS = frozenset("com org net edu gov io co de fr es uk us eu info it nl ch at".split())
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
# Words that announce each kind within the 40 characters before it.
CUES = {kind: re.compile(rf"\b(?:{words})\b", re.I) for kind, words in {
    "email": "mail|e-mail|email|contact|write|reach", "written_email": "mail|e-mail|email|contact|write|reach",
    "ip": "ip|address|host|server|login|from", "card": "card|visa|mastercard|amex|credit|payment|karte|carte|tarjeta",
    "phone": "phone|tel|call|fax|mobile|cell|telefon|t[ée]l[ée]phone|tel[ée]fono",
    "local_phone": "phone|tel|call|fax|mobile|cell|telefon|t[ée]l[ée]phone|tel[ée]fono",
    "id_number": "ssn|social|security|insurance|id", "name": "mr|mrs|ms|dr|name|dear|by|from|contact|signed"}.items()}


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    twice = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(twice[int(d)]) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlaps, found from each @ so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all strict matches, by kind and start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split(".")))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def more_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates of the looser patterns that touch no strict match."""
    return [(kind, *m.span()) for kind, pattern in zip(KINDS[len(BASE):], (_WRITTEN, _LOCAL, _ID, _NAME))
            for m in pattern.finditer(text) if not any(a < m.end() and m.start() < b for _, a, b in taken)]


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, int, int]:
    """What form, gazetteer and context say of a candidate: 1 for, -1 against, 0 nothing."""
    span = text[start:end]
    number = re.sub(r"[^0-9]", "", span)
    form = -1 if number and (len(set(number)) == 1 or number in "01234567890123456789") else 1
    if kind == "id_number" and (number[0] == "9" or "000" in (number[:3],) or number[3:5] == "00" or number[5:] == "0000"):
        form = -1
    if kind in ("email", "written_email"):
        known = 1 if re.split(r"\W+", span.rstrip(")] ").lower())[-1] in ENDINGS else -1
    elif kind == "card":
        known = 1 if number.startswith(CARD_STARTS) else -1
    elif kind == "ip":
        known = -1 if span.startswith(("0.", "127.", "255.")) else 0
    elif kind in ("phone", "local_phone"):
        known = -1 if number[-10:-7] in ("000", "123") else 0
    else:
        known = int(kind == "name")
    return form, known, int(bool(CUES[kind].search(text, max(0, start - 40), start))) or -int(kind not in BASE)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that candidates with each vote pattern are right, by
    expectation-maximisation over labelers that err independently. It starts
    from the share of votes in favour."""
    right = (patterns.sum(axis=1) + patterns.shape[1]) / (2 * patterns.shape[1]) * 0.8 + 0.1
    for _ in range(rounds):
        logs = []
        for weight in (counts * right, counts * (1 - right)):
            log = np.full(len(counts), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for labeler in patterns.T:
                share = {v: (weight[labeler == v].sum() + 1) / (weight.sum() + 3) for v in (-1, 0, 1)}
                log += np.log([share[v] for v in labeler])
            logs.append(log)
        right = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return right


def train(x: np.ndarray, right: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic classifier for soft labels, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (right - p)) - w
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return w


def _features(signature: str) -> list[float]:
    kind, *ballot = signature.split("|")
    return [1.0, *map(float, ballot), *(float(kind == k) for k in KINDS)]


def accepted(signatures: dict[str, int]) -> list[str]:
    """Of "kind|form|gazetteer|context" with their counts, those that the trained classifier takes for personal data."""
    if not signatures:
        return []
    counts = np.array(list(signatures.values()), float)
    right = estimate(np.array([[int(v) for v in s.split("|")[1:]] for s in signatures]), counts)
    x = np.array([_features(s) for s in signatures])
    return [s for s, z in zip(signatures, x @ train(x, right, counts)) if z > 0]


SPANS = "array<struct<kind: string, start: int, end: int, signature: string>>"


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``spans``: (kind, start, end,
    signature) in the order of ``KINDS`` and start, with offsets in characters.
    NULL and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("signature", pa.string())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(text):
                value = value.as_py() or ""
                spans = base_spans(value)
                spans += more_spans(value, spans)
                found.append([{"kind": k, "start": a, "end": b, "signature": "|".join(map(str, (k, *votes(value, k, a, b))))}
                              for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found, kind)], [*keep, "spans"])

    rows = docs.select(*dict.fromkeys([*keep, text]))
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for c in keep for f in rows.schema if f.name == c)
    rows = stored(rows.mapInArrow(each, f"{kinds}spans {SPANS}"), "personal-data")
    # At most 27 ballots for each kind.
    ballots = rows.select(F.explode("spans.signature").alias("s")).groupBy("s").count().orderBy("s").collect()
    good = accepted({r["s"]: r["count"] for r in ballots})
    return rows.withColumn("spans", F.filter("spans", lambda s: s["kind"].isin(*BASE) | s["signature"].isin(*good)))
