"""Title jobs: possible duplicate titles, crew sizes by decade and type, and
the wide per-fact title profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.text import normal_form, split_list
from titlemart.plans.clean import acting_credits, check_sql, load_clean
from titlemart.plans.marts import facts_from_dumps


def title_duplicates(titles: DataFrame) -> DataFrame:
    """Titles sharing a normalized primary title, type and start year: one
    row per (group, title) for groups of two or more distinct keys. Group
    sizes are partial counts joined back, never a gathered group.
    """
    keyed = (titles.where(F.col("tconst").isNotNull() & F.col("primary_title").isNotNull()
                          & F.col("start_year").isNotNull())
             .select(normal_form("primary_title").alias("norm_title"), "title_type", "start_year", "tconst")
             .distinct())
    group = ["norm_title", "title_type", "start_year"]
    sizes = (keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") >= 2))
    return keyed.join(sizes, group).select(*group, "tconst", "group_size")


def profile(facts: DataFrame, crew: DataFrame, credits: DataFrame, akas: DataFrame,
            episodes: DataFrame) -> DataFrame:
    """Each fact row with crew sizes, cast size, top-billed performer, aka
    count and episode count of its key. Each side is first reduced to one row
    per key, so the fact table meets only small, unique-keyed inputs.
    """
    people = (crew.select("tconst", F.explode(split_list("directors")).alias("p"), F.lit("d").alias("role"))
              .unionByName(crew.select("tconst", F.explode(split_list("writers")).alias("p"),
                                       F.lit("w").alias("role"))))
    crew_sizes = people.groupBy("tconst").agg(
        F.count_distinct(F.when(F.col("role") == "d", F.col("p"))).alias("directors"),
        F.count_distinct(F.when(F.col("role") == "w", F.col("p"))).alias("writers"))
    cast = credits.where(F.col("nconst").isNotNull()).groupBy("tconst").agg(
        F.count_distinct("nconst").alias("cast_size"),
        F.min_by("nconst", F.struct("ordering", "nconst")).alias("top_billed"))
    aka_counts = (akas.where(F.col("ordering").isNotNull())
                  .groupBy("tconst").agg(F.count_distinct("ordering").alias("aka_count")))
    episode_counts = (episodes.where(F.col("parent_tconst").isNotNull())
                      .groupBy(F.col("parent_tconst").alias("tconst"))
                      .agg(F.count_distinct("tconst").alias("episodes")))
    out = (facts.select("tconst", "title_type", "primary_title", "start_year", "average_rating",
                        "number_of_votes")
           .join(crew_sizes, "tconst", "left").join(cast, "tconst", "left")
           .join(aka_counts, "tconst", "left").join(episode_counts, "tconst", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("tconst", "title_type", "primary_title", "start_year", "average_rating", "number_of_votes",
                      F.coalesce("directors", zero).alias("directors"), F.coalesce("writers", zero).alias("writers"),
                      F.coalesce("cast_size", zero).alias("cast_size"), "top_billed",
                      F.coalesce("aka_count", zero).alias("aka_count"),
                      F.coalesce("episodes", zero).alias("episodes"))


def crew_sizes_by_decade(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """Per (release decade, title type): clean title rows, and the mean number
    of distinct directors and writers in the crew lines of their keys (a
    title without crew lines counts as zero).
    """
    people = (crew.select("tconst", F.explode(split_list("directors")).alias("p"), F.lit("d").alias("role"))
              .unionByName(crew.select("tconst", F.explode(split_list("writers")).alias("p"),
                                       F.lit("w").alias("role"))))
    sizes = people.groupBy("tconst").agg(
        F.count_distinct(F.when(F.col("role") == "d", F.col("p"))).alias("directors"),
        F.count_distinct(F.when(F.col("role") == "w", F.col("p"))).alias("writers"))
    decade = (F.floor(F.col("start_year") / F.lit(10)) * F.lit(10)).cast("int")
    return (titles.join(sizes, "tconst", "left")
            .groupBy(decade.alias("decade"), "title_type")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.avg(F.coalesce("directors", F.lit(0)).cast("double")).alias("mean_directors"),
                 F.avg(F.coalesce("writers", F.lit(0)).cast("double")).alias("mean_writers")))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def crew_size_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return crew_sizes_by_decade(load_clean(spark, base_dir, "title_basics"), load_clean(spark, base_dir, "title_crew"))


def duplicate_title_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_duplicates(load_clean(spark, base_dir, "title_basics"))


def title_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile(facts_from_dumps(spark, base_dir), load_clean(spark, base_dir, "title_crew"),
                   acting_credits(spark, base_dir), load_clean(spark, base_dir, "title_akas"),
                   load_clean(spark, base_dir, "title_episode"))


# Check SQL (DuckDB) for the jobs above.

TITLE_PROFILE_SQL = check_sql(
    """WITH cr AS (SELECT tconst, COUNT(DISTINCT d) FILTER (WHERE d IS NOT NULL) AS directors,
                   COUNT(DISTINCT w) FILTER (WHERE w IS NOT NULL) AS writers FROM (
          SELECT tconst, unnest(string_split(directors, ',')) AS d, NULL AS w FROM clean_title_crew
          UNION ALL SELECT tconst, NULL, unnest(string_split(writers, ',')) FROM clean_title_crew) GROUP BY tconst),
ca AS (SELECT tconst, COUNT(DISTINCT nconst) AS cast_size, arg_min(nconst, (ordering, nconst)) AS top_billed
       FROM acting_credits GROUP BY tconst),
ak AS (SELECT tconst, COUNT(DISTINCT ordering) AS aka_count FROM clean_title_akas
       WHERE ordering IS NOT NULL GROUP BY tconst),
ep AS (SELECT parent_tconst AS tconst, COUNT(DISTINCT tconst) AS episodes FROM clean_title_episode
       WHERE parent_tconst IS NOT NULL GROUP BY parent_tconst)
SELECT f.tconst, f.title_type, f.primary_title, f.start_year, f.average_rating, f.number_of_votes,
       COALESCE(cr.directors, 0) AS directors, COALESCE(cr.writers, 0) AS writers,
       COALESCE(ca.cast_size, 0) AS cast_size, ca.top_billed, COALESCE(ak.aka_count, 0) AS aka_count,
       COALESCE(ep.episodes, 0) AS episodes
FROM facts f LEFT JOIN cr ON f.tconst = cr.tconst LEFT JOIN ca ON f.tconst = ca.tconst
LEFT JOIN ak ON f.tconst = ak.tconst LEFT JOIN ep ON f.tconst = ep.tconst""",
    "facts", "clean_title_crew", "acting_credits", "clean_title_akas", "clean_title_episode")

CREW_SIZE_TREND_SQL = check_sql(
    """WITH cr AS (SELECT tconst, COUNT(DISTINCT d) FILTER (WHERE d IS NOT NULL) AS directors,
                   COUNT(DISTINCT w) FILTER (WHERE w IS NOT NULL) AS writers FROM (
          SELECT tconst, unnest(string_split(directors, ',')) AS d, NULL AS w FROM clean_title_crew
          UNION ALL SELECT tconst, NULL, unnest(string_split(writers, ',')) FROM clean_title_crew) GROUP BY tconst)
SELECT CAST(floor(b.start_year / 10) * 10 AS INTEGER) AS decade, b.title_type, COUNT(*) AS titles,
       AVG(CAST(COALESCE(cr.directors, 0) AS DOUBLE)) AS mean_directors,
       AVG(CAST(COALESCE(cr.writers, 0) AS DOUBLE)) AS mean_writers
FROM clean_title_basics b LEFT JOIN cr ON b.tconst = cr.tconst
GROUP BY CAST(floor(b.start_year / 10) * 10 AS INTEGER), b.title_type""", "clean_title_basics", "clean_title_crew")
