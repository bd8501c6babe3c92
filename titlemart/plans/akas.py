"""Alternative-title jobs: per-region, per-language and per-type counts, the
title to show per region, original-title flag checks, and a word index for
search.

Aka rows are the distinct clean alternative-title rows with a billing order
and a valid title key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.parse import MISSING_MARKER, is_title_key
from titlemart.functions.text import split_list, word_tokens
from titlemart.plans.clean import check_sql, load_clean
from titlemart.sources.dumps import read_dump


def aka_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return (load_clean(spark, base_dir, "title_akas")
            .where(F.col("ordering").isNotNull() & is_title_key("tconst"))
            .distinct())


def region_counts(akas: DataFrame) -> DataFrame:
    """Per region (NULL its own group): distinct (title, order) pairs and titles."""
    return akas.groupBy("region").agg(
        F.count_distinct(F.struct("tconst", "ordering")).alias("akas"),
        F.count_distinct("tconst").alias("titles"))


def display_titles(akas: DataFrame) -> DataFrame:
    """Per (title, region): the aka with the smallest order, then smallest text."""
    best = F.min_by(F.struct("ordering", "title"),
                    F.struct("ordering", F.col("title").isNull(), "title"))
    return (akas.where(F.col("region").isNotNull())
            .groupBy("tconst", "region").agg(best.alias("b"))
            .select("tconst", "region", "b.ordering", "b.title"))


def original_flags(akas: DataFrame) -> DataFrame:
    """Titles whose akas do not flag exactly one original title."""
    return (akas.groupBy("tconst")
            .agg(F.count_distinct("ordering").alias("akas"),
                 F.count_distinct(F.when(F.col("is_original_title") == 1, F.col("ordering"))).alias("original_flags"))
            .where(F.col("original_flags") != 1))


def token_index(raw_titles: DataFrame, raw_akas: DataFrame) -> DataFrame:
    """(token, tconst, in_primary, in_aka) for every distinct word of a
    title's primary/original titles or its aka titles.
    """
    def words(df: DataFrame, key: str, text: str, primary: bool) -> DataFrame:
        return (df.where(is_title_key(key) & (F.col(text) != F.lit(MISSING_MARKER)))
                .select(F.col(key).alias("tconst"), F.explode(word_tokens(text)).alias("token"))
                .distinct()
                .select("token", "tconst", F.lit(primary).alias("in_primary"), F.lit(not primary).alias("in_aka")))
    parts = [words(raw_titles, "tconst", "primaryTitle", True),
             words(raw_titles, "tconst", "originalTitle", True),
             words(raw_akas, "titleId", "title", False)]
    return (reduce(lambda a, b: a.unionByName(b), parts)
            .groupBy("token", "tconst")
            .agg(F.max("in_primary").alias("in_primary"), F.max("in_aka").alias("in_aka")))


def region_language_counts_of(akas: DataFrame) -> DataFrame:
    """Per (region, language), NULL each its own group: distinct (title,
    order) alternative titles and distinct titles — where localized titles
    exist and where they are missing.
    """
    return akas.groupBy("region", "language").agg(
        F.count_distinct(F.struct("tconst", "ordering")).alias("akas"),
        F.count_distinct("tconst").alias("titles"))


# The byte that joins two type values in one ``types`` field.
TYPE_SEPARATOR = "\x02"


def type_counts_of(akas: DataFrame) -> DataFrame:
    """Per (region, type value), NULL each its own group: distinct (title,
    order) alternative titles. A ``types`` field holding two values joined by
    the 0x02 byte counts for both.
    """
    typed = akas.select("tconst", "ordering", "region",
                        F.explode_outer(split_list("types", TYPE_SEPARATOR)).alias("type"))
    return typed.groupBy("region", "type").agg(F.count_distinct(F.struct("tconst", "ordering")).alias("akas"))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def aka_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_counts_of(aka_rows(spark, base_dir))


def region_language_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_language_counts_of(aka_rows(spark, base_dir))


def akas_region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_counts(aka_rows(spark, base_dir))


def localized_display_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return display_titles(aka_rows(spark, base_dir))


def original_flag_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return original_flags(aka_rows(spark, base_dir))


def title_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_index(read_dump(spark, base_dir, "title_basics"), read_dump(spark, base_dir, "title_akas"))


# Check SQL (DuckDB) for the jobs above.

AKAS_REGION_COUNTS_SQL = check_sql(
    "SELECT region, COUNT(DISTINCT (tconst, ordering)) AS akas, COUNT(DISTINCT tconst) AS titles "
    "FROM aka_rows GROUP BY region", "aka_rows")

LOCALIZED_DISPLAY_TITLE_SQL = check_sql(
    """SELECT tconst, region, ordering, title FROM (
  SELECT tconst, region, ordering, title,
         row_number() OVER (PARTITION BY tconst, region ORDER BY ordering, title NULLS LAST) AS r
  FROM aka_rows WHERE region IS NOT NULL) WHERE r = 1""", "aka_rows")

ORIGINAL_FLAG_CHECK_SQL = check_sql(
    """SELECT tconst, COUNT(DISTINCT ordering) AS akas,
       COUNT(DISTINCT ordering) FILTER (WHERE is_original_title = 1) AS original_flags
FROM aka_rows GROUP BY tconst HAVING COUNT(DISTINCT ordering) FILTER (WHERE is_original_title = 1) <> 1""",
    "aka_rows")

TITLE_TOKEN_INDEX_SQL = """WITH w AS (
  SELECT tconst, lower(unnest(regexp_extract_all(primaryTitle, '[\\pL\\pN]+'))) AS token, TRUE AS p
  FROM title_basics WHERE regexp_full_match(tconst, 'tt[0-9]+') AND primaryTitle <> '\\N'
  UNION ALL
  SELECT tconst, lower(unnest(regexp_extract_all(originalTitle, '[\\pL\\pN]+'))), TRUE
  FROM title_basics WHERE regexp_full_match(tconst, 'tt[0-9]+') AND originalTitle <> '\\N'
  UNION ALL
  SELECT titleId, lower(unnest(regexp_extract_all(title, '[\\pL\\pN]+'))), FALSE
  FROM title_akas WHERE regexp_full_match(titleId, 'tt[0-9]+') AND title <> '\\N')
SELECT token, tconst, bool_or(p) AS in_primary, bool_or(NOT p) AS in_aka FROM w GROUP BY token, tconst"""

REGION_LANGUAGE_COUNTS_SQL = check_sql(
    "SELECT region, language, COUNT(DISTINCT (tconst, ordering)) AS akas, COUNT(DISTINCT tconst) AS titles "
    "FROM aka_rows GROUP BY region, language", "aka_rows")

AKA_TYPE_COUNTS_SQL = check_sql(
    """SELECT region, type, COUNT(DISTINCT (tconst, ordering)) AS akas FROM (
  SELECT tconst, ordering, region, unnest(string_split(types, chr(2))) AS type FROM aka_rows WHERE types IS NOT NULL
  UNION ALL SELECT tconst, ordering, region, NULL FROM aka_rows WHERE types IS NULL)
GROUP BY region, type""", "aka_rows")
