"""Relations that must hold between jobs, on the sf0.01 and odd dumps."""

import pytest
from pyspark.sql import functions as F

from titlemart.plans import marts, reports
from titlemart.plans.marts import facts_from_dumps


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_type_and_year_counts_sum_to_total(spark, base):
    total = reports.report_total_titles(spark, base).first().num_of_films
    assert reports.report_type_share(spark, base).agg(F.sum("num_of_films")).first()[0] == total
    assert reports.report_titles_by_year(spark, base).agg(F.sum("num_of_films")).first()[0] == total
    shares = reports.report_type_share(spark, base).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_genre_counts_sum_to_tokens(spark, base):
    tokens = marts.title_genre_pairs(spark, base).count()
    assert marts.genre_token_counts(spark, base).agg(F.sum("num_of_films")).first()[0] == tokens
    shares = reports.report_genre_distribution(spark, base).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_genre_rules_agree_on_unique_keys(spark, base):
    facts = facts_from_dumps(spark, base)
    unique = facts.join(facts.groupBy("tconst").count().where("count = 1").select("tconst"), "tconst")
    a = sorted(map(tuple, marts.genre_counts(unique, rejoin=True).collect()))
    b = sorted(map(tuple, marts.genre_counts(unique, rejoin=False).collect()))
    assert a == b


def test_self_join_rule_counts_repeated_keys_more(spark, base):
    facts = facts_from_dumps(spark, base)
    rejoin = dict(map(tuple, marts.genre_counts(facts, rejoin=True).collect()))
    once = dict(map(tuple, marts.genre_counts(facts, rejoin=False).collect()))
    assert set(rejoin) == set(once) and all(rejoin[g] >= once[g] for g in once)


def test_cube_subtotals_add_up(spark, base):
    cube = reports.genre_type_cube(spark, base)
    total = cube.where("title_type IS NULL AND genre IS NULL").first().mentions
    assert cube.where("title_type IS NOT NULL AND genre IS NULL").agg(F.sum("mentions")).first()[0] == total
    assert cube.where("title_type IS NULL AND genre IS NOT NULL").agg(F.sum("mentions")).first()[0] == total
