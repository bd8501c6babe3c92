"""Dashboard reports and genre/type breakdowns.

The five dashboard questions — films per genre, the longest title, the share
per title type, the total, films per release year — read only the fact table
and the genre table, as the dashboard does. Each docstring states the exact
definition used. Every title in the fact table counts as a film, whatever its
type, unless a type is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from titlemart.functions.text import split_list
from titlemart.plans.clean import check_sql, load_clean
from titlemart.plans.marts import facts_from_dumps, genre_counts


def with_share(df: DataFrame, count_col: str, out: str = "share") -> DataFrame:
    """Append ``count / total count`` as a DOUBLE. The total is a one-row
    aggregate joined by broadcast, so no row moves to a single task.
    """
    total = df.agg(F.sum(count_col).alias("_total")).withColumn("_k", F.lit(0))
    return (df.withColumn("_k", F.lit(0))
            .join(F.broadcast(total), "_k")
            .withColumn(out, F.try_divide(F.col(count_col).cast("double"), F.col("_total").cast("double")))
            .drop("_k", "_total"))


def genre_distribution(genres: DataFrame) -> DataFrame:
    """(genres_name, num_of_films, share), share over all genre mentions.
    Dashboards list it by num_of_films descending, then name.
    """
    return with_share(genres.select("genres_name", "num_of_films"), "num_of_films")


def longest_title(facts: DataFrame, title_type: str | None = None) -> DataFrame:
    """The fact row with the largest runtime (smallest tconst on a tie):
    (tconst, primary_title, runtime_hours). A top-1 sort, not a global one.
    """
    rows = facts.where(F.col("runtime_minutes").isNotNull())
    if title_type is not None:
        rows = rows.where(F.col("title_type") == title_type)
    return (rows.orderBy(F.col("runtime_minutes").desc(), F.col("tconst").asc())
            .limit(1)
            .select("tconst", "primary_title",
                    (F.col("runtime_minutes").cast("double") / F.lit(60.0)).alias("runtime_hours")))


def type_share(facts: DataFrame) -> DataFrame:
    """(title_type, num_of_films, share) over all fact rows."""
    counts = facts.groupBy("title_type").agg(F.count(F.lit(1)).alias("num_of_films"))
    return with_share(counts, "num_of_films")


def total_titles(facts: DataFrame, title_type: str | None = None) -> DataFrame:
    """One row: the number of fact rows (of one type when given)."""
    rows = facts if title_type is None else facts.where(F.col("title_type") == title_type)
    return rows.agg(F.count(F.lit(1)).alias("num_of_films"))


def titles_by_year(facts: DataFrame) -> DataFrame:
    """(start_year, num_of_films), NULL year as its own group; dashboards
    show it in year order with NULL last.
    """
    return facts.groupBy("start_year").agg(F.count(F.lit(1)).alias("num_of_films"))


def top_rated_by_genre(facts: DataFrame, min_votes: int = 1000, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` best fact rows with at least ``min_votes`` votes,
    ranked by rating, then votes, both descending, then tconst.

    ``row_number() <= k`` lets Spark cut each genre to ``k`` rows inside every
    map task before the shuffle, so a genre holding most titles still moves
    only ``k`` rows per task.
    """
    cands = (facts.where(F.col("average_rating").isNotNull() & (F.col("number_of_votes") >= min_votes))
             .select("tconst", "primary_title", "average_rating", "number_of_votes",
                     F.explode(F.array_distinct(split_list("genres"))).alias("genre")))
    w = Window.partitionBy("genre").orderBy(F.col("average_rating").desc(), F.col("number_of_votes").desc(),
                                             F.col("tconst").asc())
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int").alias("rank"), "tconst", "primary_title",
                    "average_rating", "number_of_votes"))


def rating_histogram_of(ratings: DataFrame) -> DataFrame:
    """(average_rating, lines, votes) per distinct rating value, NULL included."""
    return ratings.groupBy("average_rating").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("number_of_votes"), F.lit(0)).cast("bigint").alias("votes"))


def runtime_stats(titles: DataFrame) -> DataFrame:
    """Per title type: rows, rows with a runtime, min, max, mean and lower
    median runtime. The median is exact (``percentile_disc``), kept as a
    value-to-count map that partial aggregation merges.
    """
    return titles.groupBy("title_type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("runtime_minutes").alias("with_runtime"),
        F.min("runtime_minutes").alias("min_minutes"),
        F.max("runtime_minutes").alias("max_minutes"),
        F.avg(F.col("runtime_minutes").cast("double")).alias("mean_minutes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY runtime_minutes)").cast("int")
        .alias("median_minutes"))


# Output column of each recoded title type in the year pivot.
PIVOT_COLUMNS = {"Movie": "movie", "TvSeries": "tv_series", "TvMiniSeries": "tv_mini_series",
                 "TvMovie": "tv_movie", "Video": "video"}


def type_year_pivot_of(titles: DataFrame) -> DataFrame:
    """Rows per start year, one count column per kept type (0 where none)."""
    return titles.groupBy("start_year").agg(*[
        F.count(F.when(F.col("title_type") == t, F.lit(1))).alias(name) for t, name in PIVOT_COLUMNS.items()])


def genre_type_cube_of(facts: DataFrame) -> DataFrame:
    """Genre mentions and distinct titles by (type, genre), by type, by genre
    and in total; NULL stands for "all". The total row exists even for no facts.
    """
    mentions = facts.select("tconst", "title_type", F.explode(split_list("genres")).alias("genre"))
    agg = [F.count(F.lit(1)).alias("mentions"), F.count_distinct("tconst").alias("titles")]
    sets = mentions.groupingSets([["title_type", "genre"], ["title_type"], ["genre"]],
                                 "title_type", "genre").agg(*agg)
    total = mentions.agg(*agg).select(F.lit(None).cast("string").alias("title_type"),
                                      F.lit(None).cast("string").alias("genre"), "mentions", "titles")
    return sets.select("title_type", "genre", "mentions", "titles").unionByName(total)


def decade_genre_counts_of(titles: DataFrame) -> DataFrame:
    """Token occurrences per (release decade, genre) over clean titles."""
    decade = (F.floor(F.col("start_year") / F.lit(10)) * F.lit(10)).cast("int")
    return (titles.select(decade.alias("decade"), F.explode(split_list("genres")).alias("genre"))
            .groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("titles")))


def adult_share_of(facts: DataFrame) -> DataFrame:
    """Per genre: mentions, mentions on adult-flagged rows, and their share."""
    return (facts.select(F.explode(split_list("genres")).alias("genre"),
                         (F.col("is_adult") == 1).alias("adult"))
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.count(F.when(F.col("adult"), F.lit(1))).alias("adult_mentions"))
            .withColumn("adult_share", F.try_divide(F.col("adult_mentions").cast("double"),
                                                    F.col("mentions").cast("double"))))


def genre_pairs_of(facts: DataFrame) -> DataFrame:
    """Fact rows listing both genres, per unordered pair of different genres.
    Pairs are built inside each row from its sorted distinct tokens, so no
    join is needed.
    """
    tokens = F.array_sort(F.array_distinct(split_list("genres")))
    pairs = F.flatten(F.transform(
        tokens, lambda a, i: F.transform(F.slice(tokens, i + 2, F.greatest(F.size(tokens), F.lit(1))),
                                         lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (facts.where(F.col("genres").isNotNull())
            .select(F.explode(pairs).alias("p"))
            .groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("titles")))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def report_genre_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_distribution(genre_counts(facts_from_dumps(spark, base_dir)))


def report_longest_title(spark: SparkSession, base_dir: str, title_type: str | None = None) -> DataFrame:
    return longest_title(facts_from_dumps(spark, base_dir), title_type)


def report_type_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_share(facts_from_dumps(spark, base_dir))


def report_total_titles(spark: SparkSession, base_dir: str, title_type: str | None = None) -> DataFrame:
    return total_titles(facts_from_dumps(spark, base_dir), title_type)


def report_titles_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles_by_year(facts_from_dumps(spark, base_dir))


def top_rated_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_by_genre(facts_from_dumps(spark, base_dir))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_histogram_of(load_clean(spark, base_dir, "title_ratings"))


def runtime_stats_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return runtime_stats(load_clean(spark, base_dir, "title_basics"))


def type_year_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_year_pivot_of(load_clean(spark, base_dir, "title_basics"))


def genre_type_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_type_cube_of(facts_from_dumps(spark, base_dir))


def decade_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return decade_genre_counts_of(load_clean(spark, base_dir, "title_basics"))


def adult_share_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return adult_share_of(facts_from_dumps(spark, base_dir))


def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_pairs_of(facts_from_dumps(spark, base_dir))



# Check SQL (DuckDB) for the jobs above.

_GENRE_COUNTS = ("SELECT t.genre AS genres_name, CAST(SUM(c.copies) AS BIGINT) AS num_of_films "
                 "FROM fact_tokens t JOIN (SELECT tconst, COUNT(*) AS copies FROM facts GROUP BY tconst) c "
                 "USING (tconst) GROUP BY t.genre")

REPORT_GENRE_DISTRIBUTION_SQL = check_sql(
    f"SELECT genres_name, num_of_films, num_of_films / SUM(num_of_films) OVER () AS share "
    f"FROM ({_GENRE_COUNTS})", "fact_tokens")

REPORT_LONGEST_TITLE_SQL = check_sql(
    "SELECT tconst, primary_title, CAST(runtime_minutes AS DOUBLE) / 60 AS runtime_hours FROM facts "
    "WHERE runtime_minutes IS NOT NULL ORDER BY runtime_minutes DESC, tconst ASC LIMIT 1", "facts")

REPORT_TYPE_SHARE_SQL = check_sql(
    "SELECT title_type, COUNT(*) AS num_of_films, "
    "CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share FROM facts GROUP BY title_type", "facts")

REPORT_TOTAL_TITLES_SQL = check_sql("SELECT COUNT(*) AS num_of_films FROM facts", "facts")

REPORT_TITLES_BY_YEAR_SQL = check_sql(
    "SELECT start_year, COUNT(*) AS num_of_films FROM facts GROUP BY start_year", "facts")

TOP_RATED_PER_GENRE_SQL = check_sql(
    """SELECT genre, CAST(rank AS INTEGER) AS rank, tconst, primary_title, average_rating, number_of_votes FROM (
  SELECT genre, tconst, primary_title, average_rating, number_of_votes,
         row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, number_of_votes DESC, tconst) AS rank
  FROM (SELECT tconst, primary_title, average_rating, number_of_votes,
               unnest(list_distinct(string_split(genres, ','))) AS genre
        FROM facts WHERE average_rating IS NOT NULL AND number_of_votes >= 1000 AND genres IS NOT NULL))
WHERE rank <= 10""", "facts")

RATING_HISTOGRAM_SQL = check_sql(
    "SELECT average_rating, COUNT(*) AS lines, CAST(COALESCE(SUM(number_of_votes), 0) AS BIGINT) AS votes "
    "FROM clean_title_ratings GROUP BY average_rating", "clean_title_ratings")

RUNTIME_STATS_BY_TYPE_SQL = check_sql(
    """SELECT title_type, COUNT(*) AS titles, COUNT(runtime_minutes) AS with_runtime,
       MIN(runtime_minutes) AS min_minutes, MAX(runtime_minutes) AS max_minutes,
       AVG(CAST(runtime_minutes AS DOUBLE)) AS mean_minutes,
       CAST(quantile_disc(runtime_minutes, 0.5) AS INTEGER) AS median_minutes
FROM clean_title_basics GROUP BY title_type""", "clean_title_basics")

TYPE_YEAR_PIVOT_SQL = check_sql(
    "SELECT start_year, " + ", ".join(
        f"COUNT(*) FILTER (WHERE title_type = '{t}') AS {name}" for t, name in PIVOT_COLUMNS.items())
    + " FROM clean_title_basics GROUP BY start_year", "clean_title_basics")

GENRE_TYPE_CUBE_SQL = check_sql(
    """WITH m AS (SELECT tconst, title_type, unnest(string_split(genres, ',')) AS genre
           FROM facts WHERE genres IS NOT NULL)
SELECT title_type, genre, COUNT(*) AS mentions, COUNT(DISTINCT tconst) AS titles FROM m GROUP BY title_type, genre
UNION ALL SELECT title_type, NULL, COUNT(*), COUNT(DISTINCT tconst) FROM m GROUP BY title_type
UNION ALL SELECT NULL, genre, COUNT(*), COUNT(DISTINCT tconst) FROM m GROUP BY genre
UNION ALL SELECT NULL, NULL, COUNT(*), COUNT(DISTINCT tconst) FROM m""", "facts")

DECADE_GENRE_COUNTS_SQL = check_sql(
    """SELECT decade, genre, COUNT(*) AS titles FROM (
  SELECT CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, unnest(string_split(genres, ',')) AS genre
  FROM clean_title_basics WHERE genres IS NOT NULL) GROUP BY decade, genre""", "clean_title_basics")

ADULT_SHARE_BY_GENRE_SQL = check_sql(
    """SELECT genre, COUNT(*) AS mentions, COUNT(*) FILTER (WHERE is_adult = 1) AS adult_mentions,
       CAST(COUNT(*) FILTER (WHERE is_adult = 1) AS DOUBLE) / COUNT(*) AS adult_share
FROM (SELECT is_adult, unnest(string_split(genres, ',')) AS genre FROM facts WHERE genres IS NOT NULL)
GROUP BY genre""", "facts")

GENRE_COOCCURRENCE_SQL = check_sql(
    """WITH s AS (SELECT row_number() OVER () AS rid, list_distinct(string_split(genres, ',')) AS g
           FROM facts WHERE genres IS NOT NULL),
t AS (SELECT rid, unnest(g) AS genre FROM s)
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS titles
FROM t a JOIN t b ON a.rid = b.rid AND a.genre < b.genre GROUP BY a.genre, b.genre""", "facts")
