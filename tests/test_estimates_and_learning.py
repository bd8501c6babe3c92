"""Approximate statistics, sampling and learning jobs, each checked against
an exact computation or a held-out measure.
"""

import math
from collections import Counter

import numpy as np
import pytest

from compare import duck
from titlemart.plans import estimates, learn
from titlemart.plans.clean import load_clean
from titlemart.plans.marts import facts_from_dumps


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vote_percentiles_within_rank_tolerance(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    facts = facts_from_dumps(spark, base).where("number_of_votes IS NOT NULL").toPandas()
    got = {r.title_type: r for r in estimates.votes_quantiles_approx(spark, base).collect()}
    assert set(got) == set(facts.title_type)
    for t, grp in facts.groupby("title_type"):
        values = sorted(grp.number_of_votes)
        n = len(values)
        assert got[t].rows == n
        for x, v in ((50, got[t].p50), (90, got[t].p90), (99, got[t].p99)):
            target = math.ceil(x / 100 * n)
            ranks = [i + 1 for i, w in enumerate(values) if w == v]
            assert ranks, (t, x, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_people_within_three_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {r[0]: (r[1], r[2]) for r in duck(base).execute("""
        WITH l AS (SELECT tconst, nconst FROM title_principals
                   WHERE regexp_full_match(ordering, '[+-]?[0-9]+') AND TRY_CAST(ordering AS INTEGER) IS NOT NULL),
        t AS (SELECT tconst, MIN(NULLIF(titleType, '\\N')) AS title_type FROM title_basics
              WHERE tconst IS NOT NULL GROUP BY tconst)
        SELECT t.title_type, COUNT(*), COUNT(DISTINCT NULLIF(l.nconst, '\\N'))
        FROM l LEFT JOIN t ON l.tconst = NULLIF(t.tconst, '\\N') GROUP BY t.title_type""").fetchall()}
    got = {r.title_type: (r.credits, r.people) for r in estimates.distinct_people_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for t, (credits, people) in exact.items():
        assert got[t][0] == credits
        assert abs(got[t][1] - people) <= 0.03 * people


def test_stratified_sample_bounds_and_reproducible(spark, sf_dir):
    titles = load_clean(spark, sf_dir, "title_basics")
    sizes = Counter(r.title_type for r in titles.select("title_type").collect())
    first = estimates.stratified_title_sample(spark, sf_dir).collect()
    second = estimates.stratified_title_sample(spark, sf_dir).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    kept = Counter(r.title_type for r in first)
    for t, n in sizes.items():
        mean = n * estimates.SAMPLE_FRACTION
        assert abs(kept.get(t, 0) - mean) <= 4 * math.sqrt(mean) + 1
    everything = Counter(tuple(r) for r in titles.collect())
    for row, c in Counter(tuple(r) for r in first).items():
        assert c <= everything[row]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_rating_model_beats_mean_on_held_out_rows(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    facts = facts_from_dumps(spark, base).where("average_rating IS NOT NULL")
    train_mean = facts.where(~learn.is_test_key()).agg({"average_rating": "avg"}).first()[0]
    scored = learn.rating_regression(spark, base).toPandas()
    assert len(scored) >= 100
    assert scored.predicted.map(math.isfinite).all()
    rmse = math.sqrt(((scored.predicted - scored.actual) ** 2).mean())
    base_rmse = math.sqrt(((train_mean - scored.actual) ** 2).mean())
    assert rmse <= 0.92 * base_rmse, (rmse, base_rmse)


def test_kmeans_assigns_every_fact_row_to_its_nearest_center(spark, sf_dir):
    facts = facts_from_dumps(spark, sf_dir)
    out = learn.cluster_titles(facts).toPandas()
    assert len(out) == facts.count()
    assert set(out.cluster) <= set(range(learn.CLUSTERS)) and out.cluster.nunique() > 1
    points = np.array([v.toArray() for v in out.features])
    centers = np.array([points[out.cluster.values == c].mean(axis=0) for c in sorted(set(out.cluster))])
    labels = sorted(set(out.cluster))
    # Lloyd's fixed point: each point's own center is (one of) its nearest.
    dist = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(points)), [labels.index(c) for c in out.cluster]]
    assert (own <= dist.min(axis=1) + 1e-6 * (1 + dist.min(axis=1))).mean() > 0.99


def test_sample_does_not_depend_on_partitions(spark, sf_dir):
    titles = load_clean(spark, sf_dir, "title_basics")
    draw = lambda n: sorted(map(str, estimates.stratified_sample(titles.repartition(n)).collect()))
    assert draw(3) == draw(11)
    one = titles.where("title_type is not null").limit(1)
    repeated = one.crossJoin(spark.range(4_000)).drop("id")
    assert 0 < estimates.stratified_sample(repeated, 0.1).count() < 800  # copies are drawn one by one
