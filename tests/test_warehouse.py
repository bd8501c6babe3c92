"""Loads of the star schema: lasting numbers, unknown members and late arrivals."""

import datetime

from pyspark.sql import functions as F
from titlemart.plans.warehouse import load_star, load_summary, member_numbers
from titlemart.sources.dumps import FEED_SCHEMA, dump_spec
from titlemart.sources.tables import read_table

DAY = datetime.date(2024, 5, 1)


def load(spark, dest, titles, people, credits, rated):
    def dump(name, *rows):
        schema = dump_spec(name).schema
        return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)

    arrived = datetime.datetime(2024, 5, 1, 6)
    load_star(spark, dest, dump("title_basics", *({"tconst": t, "titleType": "movie", "primaryTitle": title} for t, title in titles)),
              dump("name_basics", *({"nconst": p, "primaryName": p} for p in people)),
              dump("title_principals", *({"tconst": t, "nconst": p, "ordering": o, "category": "actor"} for t, o, p in credits)),
              spark.createDataFrame([(DAY, t, "7.5", "10", arrived) for t in rated], FEED_SCHEMA))


def test_members_keep_their_numbers_and_facts_find_late_ones(spark, tmp_path):
    dest = str(tmp_path)
    credits = [("tt1", "1", "nm1"), ("tt1", "1", "nm1"), ("tt2", "1", "nm1"), ("tt2", "2", "nm9"), ("\\N", "1", "nm1"), ("tt1", "3", None)]
    numbers = lambda name, key, number: {r[key]: r[number] for r in read_table(spark, dest, name).collect()}

    load(spark, dest, [("tt1", "One"), ("tt3", "Three"), ("bad", "No key")], ["nm1"], credits, ["tt1", "tt2", "tt2"])
    first, before = numbers("dim_titles", "tconst", "title_number"), member_numbers(spark, dest)
    assert first[None] == 0 and sorted(first.values()) == [0, 1, 2] and first.keys() == {None, "tt1", "tt3"}
    assert {r.table_name: tuple(r)[1:4] for r in load_summary(spark, dest, before).collect()} == {
        "dim_titles": (3, 0, 0), "dim_people": (2, 0, 0), "fact_credits": (3, 2, 1), "fact_ratings": (2, 1, 0)}

    # tt3, which may hold the highest number, is gone from the dump; tt2 arrives; tt1 has a new name.
    load(spark, dest, [("tt1", "Uno"), ("tt2", "Two")], ["nm1", "nm9"], credits, ["tt1", "tt2"])
    second = numbers("dim_titles", "tconst", "title_number")
    assert second == first | {"tt2": 3}
    titles = {r.tconst: r.primary_title for r in read_table(spark, dest, "dim_titles").collect()}
    assert titles == {None: None, "tt1": "Uno", "tt2": "Two", "tt3": "Three"}
    people = numbers("dim_people", "nconst", "person_number")
    assert {(r.title_number, r.person_number, r.ordering) for r in spark.table("fact_credits").collect()} == {
        (second[t], people[p], o) for t, o, p in credits[1:4]}
    assert {tuple(r) for r in load_summary(spark, dest, before).collect()} == {
        ("dim_titles", 4, 0, 0, 1, 0), ("dim_people", 3, 0, 0, 1, 0), ("fact_credits", 3, 0, 0, 0, 0), ("fact_ratings", 2, 0, 0, 0, 0)}

    # tt3 comes back under its old number.
    load(spark, dest, [("tt1", "Uno"), ("tt3", "Three")], ["nm1"], credits, ["tt1"])
    assert numbers("dim_titles", "tconst", "title_number") == second


def test_credits_of_a_title_are_stored_together(spark, tmp_path):
    credits = [(f"tt{t}", str(o), f"nm{(t * 7 + o) % 50}") for t in range(40) for o in range(10)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        load(spark, str(tmp_path), [(f"tt{t}", "Title") for t in range(40)], [f"nm{p}" for p in range(50)], credits, [])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = read_table(spark, str(tmp_path), "fact_credits").select("tconst", F.input_file_name().alias("file"))
    assert stored.count() == 400 and stored.select("file").distinct().count() > 1
    assert stored.distinct().count() == 40
