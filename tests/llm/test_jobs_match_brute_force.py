"""The jobs over whole tables against plain versions of what they return, on made-up tables with odd rows:
NULLs, empty and long texts, repeated texts, ties, no rows at all, and columns with names that the jobs use themselves."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from titlemart.llm import jobs

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = {"en": "the of and river house with from light stone water", "fr": "le la une rivière maison avec été lumière pierre où",
         "de": "der die und Fluß Häuser mit über Licht Stein schön"}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_documents():
    """(doc_id, text, lang, source, n_chars): a hot source, and texts of chance words in three languages."""
    rows = []
    for i in range(420):
        lang = ("en", "fr", "de")[i % 3]
        words = WORDS[lang].split()
        text = " ".join(words[(i * i + 7 * j * j + j) % 10].capitalize() if j % 9 == 0 else words[(i * i + 7 * j * j + j) % 10]
                        for j in range(8 + i % 40))
        rows.append((i, text, lang, "hot" if i % 3 else f"s{i % 7}", len(text)))
    rows += [(1000, None, "en", "s1", None), (1001, "", "en", None, 0), (1002, "12 + 3", None, "only", 6), (1003, "Ab" * 60_000, "fr", "s1", 120_000),
             (1004, "same text", "en", "s2", 9), (1005, "same text", "en", "s2", 9), (1006, "Ünï ПРИВЕТ", "de", "zß", 10)]
    return rows


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(made_up_documents(), DOCUMENTS)
    # Names that the jobs use for columns of their own.
    clashing = {c: docs["doc_id"] for c in ("_name", "_group", "size", "score", "tree", "digest", "path", "term", "shard", "_n", "place")}
    docs.withColumns(clashing).repartition(5).write.parquet(f"{root}/documents.parquet")
    return root


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    return root


def test_languages_of_documents_not_learned_from(spark, folder, no_rows):
    langs = {r[0]: r[2] for r in made_up_documents()}
    found = {r["doc_id"]: r for r in jobs.document_languages(spark, folder).collect()}
    assert set(found) == set(langs)
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        if i < 1000:
            assert r["lang_pred"] == langs[i]
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {1000, 1001, 1002}
    assert jobs.document_languages(spark, no_rows).count() == 0


def plain_tree(nodes):
    """The top of a tree over digests, and for each leaf its siblings (before, after) from below."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for i in owners[j]:
                    paths[i].append(("".join(nodes[run.start:j]), "".join(nodes[j + 1:run.stop])))
        owners = [[i for j in run for i in owners[j]] for run in runs]
        nodes = [sha("".join(nodes[run.start:run.stop])) for run in runs]
    return nodes[0], paths


def test_manifest_and_proofs(spark, folder, no_rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: sha("".join(map(field, (i, source, lang, n, text))))
    sources = defaultdict(list)
    for row in sorted(made_up_documents()):
        changed = (row[0], row[1] and row[1].translate(ASCII_LOWER), *row[2:])
        sources[row[3]].append((row[0], leaf(*row), leaf(*(changed if zlib.crc32(str(row[0]).encode()) % 5 == 0 else row))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, leaf, _ in sources[s]]) for s in names]
    root, upper = plain_tree([t[0] for t in trees])
    want = set()
    for name, (subroot, paths), above in zip(names, trees, upper):
        for (i, leaf_, given), path in zip(sources[name], paths):
            folded = given
            for before, after in path + above:
                folded = sha(before + folded + after)
            want.add((i, leaf_, subroot, root, sha("".join(b + a for b, a in path + above)), folded, folded == root))
    got = [tuple(r) for r in jobs.dataset_manifest(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and {r[-1] for r in got} == {True, False}
    assert jobs.dataset_manifest(spark, no_rows).count() == 0


def plain_audit(docs, least=30, top=50):
    kept_in, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in docs:
        lang, source = lang or "", source or ""
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        kept_in[lang].update(set(words))
        counts[lang, source].update(words)
        groups[lang].add(source)
    for lang, sources in groups.items():
        kept = [t for t, n in kept_in[lang].items() if n >= least]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            words = sorted((q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", words)):
                yield from ((lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked))


def test_source_divergence(spark, folder, no_rows):
    got = [tuple(r) for r in jobs.source_divergence(spark, folder).collect()]
    want = set(plain_audit(made_up_documents()))
    assert len(got) == len(want) and set(got) == want and {r[2] for r in got} == {"pair", "term"}
    assert jobs.source_divergence(spark, no_rows).count() == 0


def test_divergence_in_many_small_tasks(spark, folder):
    from titlemart.llm import divergence
    got = {tuple(r) for r in divergence.audit(spark.read.parquet(f"{folder}/documents.parquet"), least_docs=2, top=3, entries=10, returned=9).collect()}
    assert got == set(plain_audit(made_up_documents(), 2, 3))
