"""The two marts — the fact table of rated titles and the genre table — and
the genre-list views built on the fact table.

Genre tokens: a fact row's ``genres`` text split at every comma, with no
trimming, case change or de-duplication; an empty token is the genre ``''``
and a NULL list gives no token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlemart.functions.text import split_list
from titlemart.plans.clean import LINK_PREFIX, check_sql, clean_title_basics, clean_title_ratings, load_clean
from titlemart.sources.dumps import read_dump

FACT_COLUMNS = ("tconst", "title_type", "primary_title", "original_title", "is_adult", "start_year",
                "end_year", "runtime_minutes", "genres", "average_rating", "number_of_votes", "title_link")


def movie_facts(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """One fact row per pair of clean title row and clean rating row with the
    same non-NULL key: unrated titles vanish, repeats on either side multiply.
    Series, videos and adult titles stay. No join hint: ratings grow with the
    catalogue, so the planner and adaptive execution choose from real sizes.
    """
    r = ratings.select("tconst", "average_rating", "number_of_votes")
    return titles.join(r, "tconst", "inner").select(*FACT_COLUMNS)


def facts_from_dumps(spark: SparkSession, base_dir: str, link_prefix: str = LINK_PREFIX) -> DataFrame:
    """Facts straight from the two dumps, lazily."""
    titles = clean_title_basics(read_dump(spark, base_dir, "title_basics"), link_prefix)
    ratings = clean_title_ratings(read_dump(spark, base_dir, "title_ratings"))
    return movie_facts(titles, ratings)


def genre_tokens(facts: DataFrame, out: str = "genre") -> DataFrame:
    """(tconst, token) for every token occurrence of every fact row."""
    return facts.select("tconst", F.explode(split_list("genres")).alias(out))


def count_genre_tokens(facts: DataFrame) -> DataFrame:
    """(genres_name, num_of_films): token occurrences per genre over all fact
    rows. Partial counts are combined map-side, so a popular genre costs one
    row per task in the shuffle.
    """
    return (genre_tokens(facts, "genres_name")
            .groupBy("genres_name").agg(F.count(F.lit(1)).alias("num_of_films")))


def genre_counts(facts: DataFrame, rejoin: bool = True) -> DataFrame:
    """(genres_name, num_of_films) under the self-join rule: each token
    occurrence of a fact row counts once per fact row sharing its tconst
    (the result of joining the facts to their own unnested genres on tconst).

    The join is never materialised and the facts are read once. Every fact
    row emits its tokens plus one marker (a NULL token); a count per (tconst,
    token) then holds both the token occurrences and, on the marker, the
    number of rows of that tconst. A window over each tconst's few counted
    rows multiplies the two, so a tconst held by many fact rows costs one row
    per genre, not rows squared. ``rejoin=False`` counts each token
    occurrence once, which is equal when keys are unique.
    """
    if not rejoin:
        return count_genre_tokens(facts)
    marked = facts.select("tconst", F.explode(F.concat(F.array(F.lit(None).cast("string")),
                                                       F.coalesce(split_list("genres"), F.array().cast("array<string>"))))
                          .alias("genres_name"))
    per_key = marked.groupBy("tconst", "genres_name").agg(F.count(F.lit(1)).alias("n"))
    copies = F.max(F.when(F.col("genres_name").isNull(), F.col("n"))).over(Window.partitionBy("tconst"))
    return (per_key.withColumn("copies", copies)
            .where(F.col("genres_name").isNotNull())
            .groupBy("genres_name")
            .agg(F.sum(F.col("n") * F.col("copies")).cast("bigint").alias("num_of_films")))


def title_genre_pairs_of(facts: DataFrame) -> DataFrame:
    """One row per token occurrence: (tconst, genre)."""
    return genre_tokens(facts, "genre")


def genre_token_arrays_of(facts: DataFrame) -> DataFrame:
    """Per fact row: the number of tokens and the first one (NULL for NULL)."""
    tokens = split_list("genres")
    return facts.select("tconst",
                        F.size(tokens).cast("int").alias("genre_count"),
                        F.substring_index(F.col("genres"), ",", 1).alias("first_genre")
                        ).withColumn("genre_count",
                                     F.when(F.col("first_genre").isNotNull(), F.col("genre_count")))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def genre_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre mentions over the fact table, each token occurrence once."""
    return count_genre_tokens(facts_from_dumps(spark, base_dir))


def title_genre_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact genre lists unnested into (tconst, genre) rows."""
    return title_genre_pairs_of(facts_from_dumps(spark, base_dir))


def genre_token_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fact row's genre count and first genre."""
    return genre_token_arrays_of(facts_from_dumps(spark, base_dir))


def preview_titles(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean titles by key (byte order, NULL keys last): a
    top-n sort, each task keeping only its best n rows.
    """
    titles = load_clean(spark, base_dir, "title_basics")
    return titles.orderBy(F.col("tconst").asc_nulls_last()).limit(n)


def person_year_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean person row with the sentence 'The year is <birth year>'."""
    people = load_clean(spark, base_dir, "name_basics")
    return people.select("nconst", "birth_year",
                         F.concat(F.lit("The year is "), F.col("birth_year").cast("string"))
                         .alias("year_statement"))


# Check SQL (DuckDB) for the jobs above.

GENRE_TOKEN_COUNTS_SQL = check_sql(
    "SELECT genre AS genres_name, COUNT(*) AS num_of_films FROM fact_tokens GROUP BY genre", "fact_tokens")

TITLE_GENRE_PAIRS_SQL = check_sql("SELECT tconst, genre FROM fact_tokens", "fact_tokens")

GENRE_TOKEN_ARRAYS_SQL = check_sql(
    """SELECT tconst, CAST(len(string_split(genres, ',')) AS INTEGER) AS genre_count,
       string_split(genres, ',')[1] AS first_genre FROM facts""", "facts")

PREVIEW_TITLES_SQL = check_sql(
    "SELECT * FROM clean_title_basics ORDER BY tconst ASC NULLS LAST LIMIT 20", "clean_title_basics")

PERSON_YEAR_STATEMENT_SQL = check_sql(
    "SELECT nconst, birth_year, 'The year is ' || CAST(birth_year AS VARCHAR) AS year_statement "
    "FROM clean_name_basics", "clean_name_basics")
