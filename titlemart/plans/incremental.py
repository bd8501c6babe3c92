"""Bringing the stored marts up to a new day's dumps by way of the titles that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.plans.clean import clean_title_basics, clean_title_ratings
from titlemart.plans.marts import genre_counts, movie_facts
from titlemart.plans.refresh import FACTS_TABLE, GENRES_TABLE
from titlemart.sources.sinks import materialized
from titlemart.sources.tables import is_newer_than, read_table, table_path, write_table


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose number of copies differs, with ``_more``: copies in ``after`` less those in ``before``."""
    columns = after.columns
    both = before.select(*columns, F.lit(-1).alias("_n")).unionByName(after.select(*columns, F.lit(1).alias("_n")))
    return both.groupBy(*columns).agg(F.sum("_n").alias("_more")).where("_more <> 0")


def _removed_and_added(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    total = lambda sign: F.coalesce(F.sum(F.greatest(F.col("_more") * sign, F.lit(0))), F.lit(0))
    return tuple(differing_rows(before, after).agg(total(-1), total(1)).first())


def update_marts(spark: SparkSession, dest: str, earlier_titles: DataFrame, earlier_ratings: DataFrame, titles: DataFrame,
                 ratings: DataFrame) -> DataFrame:
    """Update the fact and genre tables in ``dest``, built from the earlier dumps,
    to the new dumps, and publish both. Returns per table its rows before, removed, added and after.

    Only titles with a changed line in either dump are joined and counted anew;
    all other fact rows are copied. What is replaced is read from the stored facts,
    so a second run changes nothing. If a run stops between the two tables, the genre table
    is older than the facts, and the next run counts it from them.
    """
    changed = differing_rows(earlier_titles, titles).select("tconst").unionByName(differing_rows(earlier_ratings, ratings).select("tconst"))
    keys = materialized(changed.where("tconst IS NOT NULL").distinct(), "changed-titles")
    facts, genres = read_table(spark, dest, FACTS_TABLE), read_table(spark, dest, GENRES_TABLE)
    of_changed = lambda table: table.join(keys, "tconst", "left_semi")
    old = materialized(of_changed(facts), "facts-before")
    new = materialized(movie_facts(clean_title_basics(of_changed(titles)), clean_title_ratings(of_changed(ratings))), "facts-after")
    new_facts = facts.join(keys, "tconst", "left_anti").unionByName(new)
    if is_newer_than(spark, dest, GENRES_TABLE, table_path(spark, dest, FACTS_TABLE)):
        less = genre_counts(old).withColumn("num_of_films", -F.col("num_of_films"))
        new_genres = (genres.unionByName(less).unionByName(genre_counts(new)).groupBy("genres_name")
                      .agg(F.sum("num_of_films").alias("num_of_films")).where("num_of_films > 0"))
    else:
        new_genres = genre_counts(new_facts)
    new_genres = materialized(new_genres, "genres-after")
    summary = []
    for name, before, parts in ((FACTS_TABLE, facts.count(), (old, new)), (GENRES_TABLE, genres.count(), (genres, new_genres))):
        removed, added = _removed_and_added(*parts)
        summary.append((name, before, removed, added, before - removed + added))
    if any(removed or added for _, _, removed, added, _ in summary):
        write_table(new_facts, dest, FACTS_TABLE, publish_as=FACTS_TABLE)
        write_table(new_genres, dest, GENRES_TABLE, 1, GENRES_TABLE)
    return spark.createDataFrame(summary, "table_name string, rows_before long, rows_removed long, rows_added long, rows_after long")
