"""Batch jobs over the daily ratings feed: per-snapshot rows, vote deltas,
trending titles, type-2 rating history, late arrivals by title type, and
merging current ratings into the fact table.

Feed rows: ``averageRating`` and ``numVotes`` parse like the ratings cleaner;
per (tconst, snapshot_date) the row with the latest ``loaded_at`` (then the
most votes) is used, so arrival order never matters. After that step a title
has at most one row per snapshot day, which bounds every per-title window
below by the number of days in the feed, not by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlemart.functions.parse import nullify_marker, parse_double, parse_int
from titlemart.operators.ranking import top_n
from titlemart.plans.clean import check_sql, load_clean
from titlemart.plans.marts import FACT_COLUMNS, facts_from_dumps
from titlemart.sources.dumps import dump_path, read_dump, read_feed
from titlemart.sources.tables import is_newer_than, read_table, tables_dir, write_table


def parse_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with typed rating and votes."""
    return feed.select("snapshot_date", "tconst",
                       parse_double(nullify_marker("averageRating")).alias("average_rating"),
                       parse_int(nullify_marker("numVotes")).alias("number_of_votes"),
                       "loaded_at")


def snapshot_rows(feed: DataFrame) -> DataFrame:
    """One parsed row per (tconst, snapshot_date): the latest arrival, then
    the most votes. An aggregate, so repeats combine map-side.
    """
    best = F.max_by(F.struct("average_rating", "number_of_votes", "loaded_at"),
                    F.struct("loaded_at", "number_of_votes"))
    return (parse_feed(feed).groupBy("tconst", "snapshot_date").agg(best.alias("b"))
            .select("tconst", "snapshot_date", "b.average_rating", "b.number_of_votes", "b.loaded_at"))


def current_ratings(feed: DataFrame) -> DataFrame:
    """Per tconst, the row of its latest snapshot day."""
    best = F.max_by(F.struct("snapshot_date", "average_rating", "number_of_votes", "loaded_at"),
                    F.struct("snapshot_date", "loaded_at", "number_of_votes"))
    return (parse_feed(feed).groupBy("tconst").agg(best.alias("b"))
            .select("tconst", "b.snapshot_date", "b.average_rating", "b.number_of_votes", "b.loaded_at"))


def vote_deltas(rows: DataFrame) -> DataFrame:
    """Votes gained since the previous snapshot of the same title."""
    w = Window.partitionBy("tconst").orderBy("snapshot_date")
    return rows.select(
        "tconst", "snapshot_date", "number_of_votes",
        F.lag("snapshot_date").over(w).alias("prev_snapshot_date"),
        (F.col("number_of_votes").cast("bigint") - F.lag("number_of_votes").over(w).cast("bigint"))
        .alias("votes_gained"))


def trending(rows: DataFrame, days: int = 7, n: int = 20) -> DataFrame:
    """The ``n`` titles with the most votes gained over the last ``days``
    snapshot days: votes at their latest row in the window minus votes at
    their latest row before it (0 if none).
    """
    voted = rows.where(F.col("number_of_votes").isNotNull())
    last = rows.agg(F.max("snapshot_date").alias("_d")).withColumn("_k", F.lit(0))
    start = F.date_sub(F.col("_d"), days - 1)
    per_title = (voted.withColumn("_k", F.lit(0)).join(F.broadcast(last), "_k")
                 .groupBy("tconst")
                 .agg(F.max_by("number_of_votes", F.when(F.col("snapshot_date") >= start, F.col("snapshot_date")))
                      .alias("end_votes"),
                      F.max_by("number_of_votes", F.when(F.col("snapshot_date") < start, F.col("snapshot_date")))
                      .alias("base_votes"))
                 .where(F.col("end_votes").isNotNull())
                 .withColumn("votes_gained",
                             F.col("end_votes").cast("bigint") - F.coalesce(F.col("base_votes"), F.lit(0)).cast("bigint")))
    return (top_n(per_title, [F.col("votes_gained").desc(), F.col("tconst").asc()], n)
            .select("rank", "tconst", "votes_gained", "end_votes"))


def history_intervals(rows: DataFrame) -> DataFrame:
    """Type-2 history: one row per run of unchanged (rating, votes) per title,
    valid from its first snapshot to the next run's first (exclusive).
    """
    w = Window.partitionBy("tconst").orderBy("snapshot_date")
    same = (F.lag("snapshot_date").over(w).isNotNull()
            & F.lag("average_rating").over(w).eqNullSafe(F.col("average_rating"))
            & F.lag("number_of_votes").over(w).eqNullSafe(F.col("number_of_votes")))
    starts = rows.withColumn("_same", same).where(~F.col("_same"))
    following = F.lead("snapshot_date").over(w)
    return starts.select("tconst", F.col("snapshot_date").alias("valid_from"), following.alias("valid_to"),
                         "average_rating", "number_of_votes", following.isNull().alias("is_current"))


def merge_current(facts: DataFrame, current: DataFrame, titles: DataFrame) -> DataFrame:
    """Facts with the feed's current ratings: matched rows take the feed's
    non-NULL values; titles rated only in the feed are inserted, one row per
    clean title row with their key.
    """
    cur = current.select("tconst", F.col("average_rating").alias("_r"), F.col("number_of_votes").alias("_v"))
    updated = (facts.join(cur, "tconst", "left")
               .withColumn("average_rating", F.coalesce("_r", "average_rating"))
               .withColumn("number_of_votes", F.coalesce("_v", "number_of_votes"))
               .select(*FACT_COLUMNS))
    fresh = cur.join(facts.select("tconst").distinct(), "tconst", "left_anti")
    inserted = (titles.join(fresh, "tconst")
                .select(*[F.col("_r").alias(c) if c == "average_rating" else
                          F.col("_v").alias(c) if c == "number_of_votes" else F.col(c) for c in FACT_COLUMNS]))
    return updated.unionByName(inserted)


def late_arrivals(feed: DataFrame, raw_titles: DataFrame) -> DataFrame:
    """Per snapshot day and title type (the smallest type text among the
    key's title lines; NULL when none): distinct feed rows, those that
    arrived after their day (UTC), and the largest delay in days.
    """
    arrival = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(arrival, F.col("snapshot_date"))
    types = (raw_titles.select("tconst", nullify_marker("titleType").alias("t"))
             .where(F.col("tconst").isNotNull())
             .groupBy("tconst").agg(F.min("t").alias("title_type")))
    return (feed.distinct().join(types, "tconst", "left")
            .groupBy("snapshot_date", "title_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay > 0).alias("late_rows"),
                 F.coalesce(F.max(F.greatest(delay, F.lit(0))), F.lit(0)).cast("int").alias("max_delay_days")))


def rating_drift(ratings: DataFrame, current: DataFrame) -> DataFrame:
    """Per title in both the ratings dump and the feed: the dump's rating
    (where a key has several dump rows, the one with the most votes, then the
    highest rating), the feed's current one, and the change in each.
    """
    best = F.max_by(F.struct("average_rating", "number_of_votes"),
                    F.struct(F.col("number_of_votes").isNotNull(), "number_of_votes",
                             F.col("average_rating").isNotNull(), "average_rating"))
    dump = (ratings.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(best.alias("d"))
            .select("tconst", F.col("d.average_rating").alias("dump_rating"),
                    F.col("d.number_of_votes").alias("dump_votes")))
    feed = current.select("tconst", F.col("average_rating").alias("feed_rating"),
                          F.col("number_of_votes").alias("feed_votes"))
    return (dump.join(feed, "tconst")
            .select("tconst", "dump_rating", "dump_votes", "feed_rating", "feed_votes",
                    (F.col("feed_rating") - F.col("dump_rating")).alias("rating_change"),
                    (F.col("feed_votes").cast("bigint") - F.col("dump_votes").cast("bigint")).alias("votes_change")))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def rating_drift_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_drift(load_clean(spark, base_dir, "title_ratings"), current_ratings(read_feed(spark, base_dir)))


def late_arrivals_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals(read_feed(spark, base_dir), read_dump(spark, base_dir, "title_basics"))


def daily_vote_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return vote_deltas(snapshot_rows(read_feed(spark, base_dir)))


def trending_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending(snapshot_rows(read_feed(spark, base_dir)))


def ratings_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_intervals(snapshot_rows(read_feed(spark, base_dir)))


def incremental_facts_upsert(spark: SparkSession, base_dir: str, table: str = "facts_movies", dest: str | None = None) -> DataFrame:
    """Merge the feed's current ratings into the facts stored in ``dest``, by
    default those that the refresh of these dumps stored and published. Facts
    older than the dumps, or none, are built first. A merge stopped midway leaves the facts
    as they were, and merging the same ratings again yields the same rows.
    """
    dest = dest or tables_dir(spark, base_dir)
    if not is_newer_than(spark, dest, table, dump_path(base_dir, "title_basics"), dump_path(base_dir, "title_ratings")):
        write_table(facts_from_dumps(spark, base_dir), dest, table, publish_as=table)
    titles = load_clean(spark, base_dir, "title_basics")
    merged = merge_current(read_table(spark, dest, table), current_ratings(read_feed(spark, base_dir)), titles)
    write_table(merged, dest, table, publish_as=table)
    return spark.table(table)


# Check SQL (DuckDB) for the jobs above.

FEED_ROWS_SQL = """WITH parsed AS (
  SELECT snapshot_date, tconst,
         CASE WHEN regexp_full_match(averageRating, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(averageRating AS DOUBLE) END AS average_rating,
         CASE WHEN regexp_full_match(numVotes, '[+-]?[0-9]+') THEN TRY_CAST(numVotes AS INTEGER) END
              AS number_of_votes,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM ratings_daily),
rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst, snapshot_date
                        ORDER BY loaded_at DESC, number_of_votes DESC NULLS LAST) AS _r FROM parsed) WHERE _r = 1)
"""

DAILY_VOTE_DELTAS_SQL = FEED_ROWS_SQL + """SELECT tconst, snapshot_date, number_of_votes,
       lag(snapshot_date) OVER w AS prev_snapshot_date,
       CAST(number_of_votes AS BIGINT) - lag(number_of_votes) OVER w AS votes_gained
FROM rows WINDOW w AS (PARTITION BY tconst ORDER BY snapshot_date)"""

TRENDING_TITLES_SQL = FEED_ROWS_SQL + """, d AS (SELECT MAX(snapshot_date) AS d FROM rows),
t AS (SELECT tconst,
        arg_max(number_of_votes, snapshot_date) FILTER (WHERE snapshot_date >= (SELECT d FROM d) - 6) AS end_votes,
        arg_max(number_of_votes, snapshot_date) FILTER (WHERE snapshot_date < (SELECT d FROM d) - 6) AS base_votes
      FROM rows WHERE number_of_votes IS NOT NULL GROUP BY tconst)
SELECT CAST(row_number() OVER (ORDER BY end_votes - COALESCE(base_votes, 0) DESC, tconst) AS INTEGER) AS rank,
       tconst, CAST(end_votes AS BIGINT) - COALESCE(base_votes, 0) AS votes_gained, end_votes
FROM t WHERE end_votes IS NOT NULL ORDER BY rank LIMIT 20"""

RATINGS_HISTORY_INTERVALS_SQL = FEED_ROWS_SQL + """, c AS (
  SELECT *, (lag(snapshot_date) OVER w IS NOT NULL
             AND lag(average_rating) OVER w IS NOT DISTINCT FROM average_rating
             AND lag(number_of_votes) OVER w IS NOT DISTINCT FROM number_of_votes) AS same
  FROM rows WINDOW w AS (PARTITION BY tconst ORDER BY snapshot_date))
SELECT tconst, snapshot_date AS valid_from, lead(snapshot_date) OVER w AS valid_to, average_rating, number_of_votes,
       lead(snapshot_date) OVER w IS NULL AS is_current
FROM c WHERE NOT same WINDOW w AS (PARTITION BY tconst ORDER BY snapshot_date)"""

INCREMENTAL_FACTS_UPSERT_SQL = check_sql(
    FEED_ROWS_SQL + """, cur AS (
  SELECT tconst, average_rating, number_of_votes FROM (SELECT *, row_number() OVER (PARTITION BY tconst
         ORDER BY snapshot_date DESC, loaded_at DESC, number_of_votes DESC NULLS LAST) AS _c FROM rows) WHERE _c = 1)
SELECT f.tconst, f.title_type, f.primary_title, f.original_title, f.is_adult, f.start_year, f.end_year,
       f.runtime_minutes, f.genres, COALESCE(c.average_rating, f.average_rating) AS average_rating,
       COALESCE(c.number_of_votes, f.number_of_votes) AS number_of_votes, f.title_link
FROM facts f LEFT JOIN cur c ON f.tconst = c.tconst
UNION ALL
SELECT b.tconst, b.title_type, b.primary_title, b.original_title, b.is_adult, b.start_year, b.end_year,
       b.runtime_minutes, b.genres, c.average_rating, c.number_of_votes, b.title_link
FROM cur c JOIN clean_title_basics b ON b.tconst = c.tconst
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.tconst = c.tconst)""", "facts")

LATE_ARRIVALS_BY_TYPE_SQL = """WITH d AS (
  SELECT DISTINCT snapshot_date, tconst, averageRating, numVotes, timezone('UTC', loaded_at) AS loaded_at
  FROM ratings_daily),
t AS (SELECT tconst, MIN(NULLIF(titleType, '\\N')) AS title_type FROM title_basics
      WHERE tconst IS NOT NULL GROUP BY tconst)
SELECT d.snapshot_date, t.title_type, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(d.loaded_at AS DATE) > d.snapshot_date) AS late_rows,
       CAST(COALESCE(MAX(GREATEST(date_diff('day', d.snapshot_date, CAST(d.loaded_at AS DATE)), 0)), 0) AS INTEGER)
         AS max_delay_days
FROM d LEFT JOIN t ON d.tconst = t.tconst GROUP BY d.snapshot_date, t.title_type"""

RATING_DRIFT_FROM_FEED_SQL = check_sql(
    FEED_ROWS_SQL + """, cur AS (
  SELECT tconst, average_rating, number_of_votes FROM (SELECT *, row_number() OVER (PARTITION BY tconst
         ORDER BY snapshot_date DESC, loaded_at DESC, number_of_votes DESC NULLS LAST) AS _c FROM rows) WHERE _c = 1),
d AS (SELECT tconst, average_rating, number_of_votes FROM (SELECT *, row_number() OVER (PARTITION BY tconst
         ORDER BY number_of_votes DESC NULLS LAST, average_rating DESC NULLS LAST) AS _d
       FROM clean_title_ratings WHERE tconst IS NOT NULL) WHERE _d = 1)
SELECT d.tconst, d.average_rating AS dump_rating, d.number_of_votes AS dump_votes,
       c.average_rating AS feed_rating, c.number_of_votes AS feed_votes,
       c.average_rating - d.average_rating AS rating_change,
       CAST(c.number_of_votes AS BIGINT) - CAST(d.number_of_votes AS BIGINT) AS votes_change
FROM d JOIN cur c ON d.tconst = c.tconst""", "clean_title_ratings")
