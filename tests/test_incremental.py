"""Marts updated from one day's dumps to the next are those built from the new dumps alone."""

from collections import Counter

from titlemart.plans.clean import clean_title_basics, clean_title_ratings
from titlemart.plans.incremental import update_marts
from titlemart.plans.marts import genre_counts, movie_facts
from titlemart.sources.dumps import read_dump
from titlemart.sources.tables import read_table, write_table


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_updated_marts_equal_rebuilt_ones(spark, data_root, tmp_path):
    dest = str(tmp_path)
    titles, ratings = (read_dump(spark, f"{data_root}/odd", name) for name in ("title_basics", "title_ratings"))
    # The earlier dumps lack some lines and hold others twice.
    before = (titles.where("tconst NOT LIKE '%7'").unionByName(titles.where("tconst LIKE '%1'")), ratings.where("tconst NOT LIKE '%2'"))
    build = lambda t, r: movie_facts(clean_title_basics(t), clean_title_ratings(r))
    write_table(build(*before), dest, "facts_movies")
    write_table(genre_counts(read_table(spark, dest, "facts_movies")), dest, "dim_genres")
    old = {name: rows(read_table(spark, dest, name)) for name in ("facts_movies", "dim_genres")}
    want = {"facts_movies": rows(build(titles, ratings)), "dim_genres": rows(genre_counts(build(titles, ratings)))}
    summary = {r[0]: tuple(r)[1:] for r in update_marts(spark, dest, *before, titles, ratings).collect()}
    for name in want:
        assert rows(read_table(spark, dest, name)) == want[name] == rows(spark.table(name))
        assert summary[name] == (old[name].total(), (old[name] - want[name]).total(), (want[name] - old[name]).total(), want[name].total())
    again = update_marts(spark, dest, *before, titles, ratings).collect()
    assert all(r["rows_removed"] == r["rows_added"] == 0 for r in again)
    # A run that stopped after the facts: the genre table is older, and the next run counts it from them.
    write_table(build(*before), dest, "facts_movies")
    update_marts(spark, dest, *before, titles, ratings)
    assert {name: rows(read_table(spark, dest, name)) for name in want} == want
