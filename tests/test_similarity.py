"""Similarity jobs: cast top-k against brute-force SQL (also with most
performers treated as heavy), MinHash pairs against exact Jaccard of all pairs.
"""

import itertools
import re

import pytest

from compare import assert_same, duck
from titlemart.plans import similarity
from titlemart.plans.clean import load_clean


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("heavy", [similarity.HEAVY_DEGREE, 3, 1])
def test_cast_topk_matches_brute_force(spark, data_root, folder, heavy):
    base = f"{data_root}/{folder}"
    got = similarity.cast_topk(similarity.movie_casts(spark, base), heavy_degree=heavy)
    assert_same(got, duck(base), similarity.TITLE_SIMILARITY_TOPK_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_minhash_pairs_precise_and_recall_high_pairs(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    titles = load_clean(spark, base, "title_basics").where("tconst IS NOT NULL").select("tconst", "primary_title")
    sets = {}
    for r in titles.collect():
        if r.primary_title is None:
            continue
        words = {w.lower() for w in re.findall(r"[^\W_]+", r.primary_title)}
        sets.setdefault(r.tconst, set()).update(words)
    sets = {k: v for k, v in sets.items() if len(v) >= 3}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.6:
            exact[(a, b)] = j
    got = {(r.tconst_a, r.tconst_b): r.jaccard for r in similarity.similar_titles_minhash(spark, base).collect()}
    for pair, j in got.items():
        assert pair in exact and abs(exact[pair] - j) < 1e-12
    high = [p for p, j in exact.items() if j >= 0.9]
    if high:
        assert sum(p in got for p in high) >= 0.9 * len(high)


def test_minhash_pairs_of_large_groups_are_split_and_come_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COPIES_TOGETHER", 3)
    monkeypatch.setattr(similarity, "BAND_SPLIT_ABOVE", 2)
    words = {f"tt{i}": ["a", "b", "c"] if i < 10 else ["d", "e", "f", "g"] for i in range(14)}
    sets = spark.createDataFrame(list(words.items()), "tconst string, words array<string>")
    got = sorted(tuple(r) for r in similarity.minhash_pairs(sets).collect())
    assert got == [(a, b, 1.0) for a, b in itertools.combinations(sorted(words), 2) if words[a] == words[b]]


def test_minhash_pairs_are_the_same_in_every_run(spark, data_root):
    first, second = (sorted(map(tuple, similarity.similar_titles_minhash(spark, f"{data_root}/sf0.01").collect())) for _ in range(2))
    assert first == second
