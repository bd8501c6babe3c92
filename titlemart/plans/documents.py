"""One nested document per title for a search site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.text import split_list
from titlemart.operators.lookup import join_by_key
from titlemart.plans.clean import acting_credits, load_clean, names_by_person
from titlemart.plans.teams import best_ratings
from titlemart.sources.tables import tables_dir, write_table

DOCUMENTS_TABLE = "title_documents"


def in_order(*columns: Column | str) -> Column:
    """The structs of a group, sorted by their fields, NULL first."""
    return F.array_sort(F.collect_list(F.struct(*columns)))


def nested(titles: DataFrame, ratings: DataFrame, crew: DataFrame, credits: DataFrame, names: DataFrame, akas: DataFrame) -> DataFrame:
    """One document per distinct title row, from clean tables and one name row per
    person. Lists keep their order, and one without entries is empty, never NULL.

    Names are looked up for all crew and cast entries in one join, dealt so that a
    person with very many entries is spread over tasks; then each title's entries are put together again.
    """
    crew = crew.where("tconst IS NOT NULL").distinct()
    members = [crew.select("tconst", F.lit(job).alias("list"), F.posexplode(split_list(job)).alias("nth", "nconst"),
                           F.lit(None).cast("string").alias("characters")) for job in ("directors", "writers")]
    cast = credits.where("tconst IS NOT NULL").select("tconst", F.lit("cast").alias("list"), F.col("ordering").alias("nth"), "nconst", "characters")
    entries = join_by_key(members[0].unionByName(members[1]).unionByName(cast.distinct()),
                          names.select("nconst", F.col("primary_name").alias("name")), "nconst")
    people = entries.groupBy("tconst").agg(in_order("list", "nth", "nconst", "name", "characters").alias("people"))
    others = (akas.where("tconst IS NOT NULL AND title IS NOT NULL").select("tconst", "region", "title").distinct()
              .groupBy("tconst").agg(in_order("region", "title").alias("other_titles")))
    of_crew = lambda job: F.transform(F.filter("people", lambda p: p["list"] == job), lambda p: F.struct(p["nconst"].alias("nconst"), p["name"].alias("name")))
    of_cast = F.transform(F.filter("people", lambda p: p["list"] == "cast"), lambda p: F.struct(
        p["nth"].alias("ordering"), p["nconst"].alias("nconst"), p["name"].alias("name"), p["characters"].alias("characters")))
    whole = (titles.where("tconst IS NOT NULL").distinct().join(ratings, "tconst", "left").join(people, "tconst", "left")
             .join(others, "tconst", "left"))
    lists = {"genres": split_list("genres"), "directors": of_crew("directors"), "writers": of_crew("writers"), "cast_list": of_cast,
             "other_titles": F.col("other_titles")}
    filled = [F.coalesce(c, F.array().cast(whole.select(c).schema[0].dataType)).alias(n) for n, c in lists.items()]
    return whole.select("tconst", "title_type", "primary_title", "start_year", filled[0], "average_rating", "number_of_votes", *filled[1:])


def title_documents(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Replace the table of title documents in ``dest`` (by default where all
    tables of these dumps lie) and return it."""
    load = lambda name: load_clean(spark, base_dir, name)
    documents = nested(load("title_basics"), best_ratings(load("title_ratings")), load("title_crew"), acting_credits(spark, base_dir),
                       names_by_person(spark, base_dir), load("title_akas"))
    return spark.read.parquet(write_table(documents, dest or tables_dir(spark, base_dir), DOCUMENTS_TABLE))
