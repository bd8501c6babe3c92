"""A star schema for dashboards: titles and people as dimensions with lasting
number keys, credits and daily ratings as facts that hold these numbers.

A dimension's row 0 stands for unknown members, so a fact always finds its
row. A member keeps its number in all later loads, also while the dumps lack it: its last
known row stays, and no number is given twice. Every load looks the facts' keys up anew,
so a fact loaded before its title or person points at it from the next load on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.parse import is_person_key, is_title_key
from titlemart.operators.numbering import number_keys
from titlemart.plans.clean import clean_name_basics, one_line_per_title, one_row_per_person
from titlemart.plans.feed import snapshot_rows
from titlemart.sources.sinks import materialized
from titlemart.sources.tables import read_table, table_path, write_table

# Each dimension's member key and number.
DIMENSIONS = {"dim_titles": ("tconst", "title_number"), "dim_people": ("nconst", "person_number")}
FACTS = ("fact_credits", "fact_ratings")


def update_dimension(spark: SparkSession, dest: str, name: str, members: DataFrame) -> DataFrame:
    """Bring dimension ``name`` in ``dest`` up to ``members``, one row per key, and
    return its keys and numbers. Known members take their new values and keep their number."""
    key, number = DIMENSIONS[name]
    if table_path(spark, dest, name):
        stored = read_table(spark, dest, name)
    else:
        stored = spark.createDataFrame([(0, None)], f"{number} long, {key} string")
    known = stored.where(F.col(key).isNotNull()).select(key, number)
    new = materialized(members.select(key).join(known, key, "left_anti"), f"{name}-new")
    numbers = known.unionByName(number_keys(new, key, number, stored.agg(F.max(number)).first()[0]))
    # Members that the dumps lack are found by their keys alone, as they are few and rows are wide.
    gone = materialized(known.select(key).join(members.select(key), key, "left_anti"), f"{name}-gone")
    unknown = stored.where(F.col(key).isNull())
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [members.join(numbers, key), stored.join(gone, key, "left_semi"), unknown])
    write_table(rows.select(number, *members.columns), dest, name, publish_as=name, compression="zstd")
    return read_table(spark, dest, name).where(F.col(key).isNotNull()).select(key, number)


def _or_unknown(number: str) -> Column:
    return F.coalesce(number, F.lit(0)).alias(number)


def load_star(spark: SparkSession, dest: str, titles: DataFrame, people: DataFrame, principals: DataFrame, feed: DataFrame) -> None:
    """Load the four tables in ``dest`` from raw dumps and the ratings feed, and
    publish them. Lines without a valid title or person key are left out.

    Dimensions are written first. If a load stops midway, the facts of the load before
    still find their rows, and the next load completes the tables.
    """
    title_numbers = update_dimension(spark, dest, "dim_titles", one_line_per_title(titles.where(is_title_key("tconst"))))
    people_numbers = update_dimension(spark, dest, "dim_people", one_row_per_person(clean_name_basics(people.where(is_person_key("nconst")))))
    credits = principals.where(is_title_key("tconst") & is_person_key("nconst")).select("tconst", "ordering", "nconst", "category")
    # A person may have very many credits, a title has few: so repeats are removed and titles looked up where a title's credits meet.
    credits = (credits.join(people_numbers, "nconst", "left").repartition("tconst")
               .groupBy("tconst", "ordering", "nconst", "person_number").agg(F.min("category").alias("category"))
               .join(title_numbers, "tconst", "left"))
    write_table(credits.select(_or_unknown("title_number"), _or_unknown("person_number"), "tconst", "nconst", "ordering", "category"), dest,
                "fact_credits", publish_as="fact_credits", compression="zstd")
    ratings = snapshot_rows(feed.where(is_title_key("tconst")).repartition("tconst")).join(title_numbers, "tconst", "left")
    write_table(ratings.select(_or_unknown("title_number"), "tconst", "snapshot_date", "average_rating", "number_of_votes"), dest, "fact_ratings",
                publish_as="fact_ratings", compression="zstd")


def member_numbers(spark: SparkSession, dest: str) -> dict[str, DataFrame]:
    """A copy of each dimension's keys and numbers, to compare a later load with."""
    return {name: materialized(read_table(spark, dest, name).select(*columns), f"{name}-numbers") for name, columns in DIMENSIONS.items()}


def load_summary(spark: SparkSession, dest: str, before: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its rows, facts whose title or person is unknown, and, since
    the numbers ``before``, new members and members whose number changed."""
    none = F.lit(0).cast("long")
    parts = []
    for name, (key, number) in DIMENSIONS.items():
        earlier = before[name].select(key, F.col(number).alias("_earlier"))
        # NULL keys meet too, as the unknown member is in both.
        both = read_table(spark, dest, name).alias("now").join(earlier.alias("was"), F.col(f"now.{key}").eqNullSafe(F.col(f"was.{key}")), "left")
        parts.append(both.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), none.alias("unknown_titles"),
                              none.alias("unknown_people"), F.count_if(F.col("_earlier").isNull()).alias("new_members"),
                              F.count_if(F.col("_earlier") != F.col(number)).alias("renumbered")))
    for name in FACTS:
        facts = read_table(spark, dest, name)
        unknown = [F.count_if(F.col(number) == 0) if number in facts.columns else none for _, number in DIMENSIONS.values()]
        parts.append(facts.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), unknown[0].alias("unknown_titles"),
                               unknown[1].alias("unknown_people"), none.alias("new_members"), none.alias("renumbered")))
    return reduce(DataFrame.unionByName, parts)
