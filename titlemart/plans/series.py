"""Series jobs: episode counts, rating roll-ups per series and per season,
numbering gaps, next-episode links and year-span checks.

Episode rows are the distinct clean episode rows whose own key and parent key
are valid title keys. One daily series is the parent of about a sixth of all
episodes, so per-series work is done with partial aggregates or pre-reduced
to one row per (series, value) before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlemart.functions.parse import is_title_key
from titlemart.operators.sequence import with_next
from titlemart.plans.clean import check_sql, load_clean, titles_by_key
from titlemart.sources.dumps import read_dump


def episode_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return (load_clean(spark, base_dir, "title_episode")
            .where(is_title_key("tconst") & is_title_key("parent_tconst"))
            .distinct())


def series_episode_counts(episodes: DataFrame, raw_titles: DataFrame) -> DataFrame:
    """Per parent: distinct episodes and seasons, top season and episode
    numbers, and whether any title line has the parent's key.
    """
    keys = raw_titles.select(F.col("tconst").alias("parent_tconst")).distinct().withColumn("parent_found",
                                                                                          F.lit(True))
    counts = episodes.groupBy("parent_tconst").agg(
        F.count_distinct("tconst").alias("episodes"),
        F.count_distinct("season_number").alias("seasons"),
        F.max("season_number").alias("max_season"),
        F.max("episode_number").alias("max_episode"))
    return (counts.join(keys, "parent_tconst", "left")
            .withColumn("parent_found", F.coalesce("parent_found", F.lit(False))))


def rating_rollup(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per parent: rated episodes, total votes, vote-weighted mean rating."""
    rated = (ratings.where(F.col("average_rating").isNotNull() & F.col("number_of_votes").isNotNull())
             .select("tconst", "average_rating", "number_of_votes").distinct())
    pairs = episodes.select("parent_tconst", "tconst").distinct().join(rated, "tconst")
    return (pairs.groupBy("parent_tconst")
            .agg(F.count_distinct("tconst").alias("rated_episodes"),
                 F.sum("number_of_votes").cast("bigint").alias("total_votes"),
                 F.sum(F.col("average_rating") * F.col("number_of_votes")).alias("_weighted"))
            .select("parent_tconst", "rated_episodes", "total_votes",
                    F.try_divide(F.col("_weighted"), F.col("total_votes").cast("double")).alias("weighted_rating")))


def numbering_gaps(episodes: DataFrame) -> DataFrame:
    """Per (parent, season): highest episode number, distinct numbers present,
    and how many of 1..highest are missing.
    """
    numbered = episodes.where(F.col("season_number").isNotNull() & (F.col("episode_number") >= 1))
    return (numbered.groupBy("parent_tconst", "season_number")
            .agg(F.max("episode_number").alias("max_episode"),
                 F.count_distinct("episode_number").alias("present"))
            .withColumn("missing", F.col("max_episode").cast("bigint") - F.col("present")))


def season_gaps(episodes: DataFrame) -> DataFrame:
    """Seasons that do not follow on the one before: per (parent, season), the
    season before it (NULL for a series' first), how many season numbers are
    skipped between the two, and the missing episodes of ``numbering_gaps``.
    Episodes are first reduced to one row per season, so a huge series is small.
    """
    seasons = episodes.where(F.col("season_number") >= 1).select("parent_tconst", "season_number").distinct()
    previous = F.lag("season_number").over(Window.partitionBy("parent_tconst").orderBy("season_number"))
    skipped = F.col("season_number") - 1 - F.coalesce("previous_season", F.lit(0))
    gaps = numbering_gaps(episodes).select("parent_tconst", "season_number", F.col("missing").alias("missing_episodes"))
    return (seasons.withColumn("previous_season", previous).withColumn("skipped_seasons", skipped)
            .where(F.col("skipped_seasons") > 0).join(gaps, ["parent_tconst", "season_number"], "left"))


def next_links(episodes: DataFrame) -> DataFrame:
    """Every numbered episode with the next one of its series, ordered by
    season, episode, then key.
    """
    numbered = (episodes.where(F.col("season_number").isNotNull() & F.col("episode_number").isNotNull())
                .select("tconst", "parent_tconst", "season_number", "episode_number"))
    return with_next(numbered, "parent_tconst", ["season_number", "episode_number", "tconst"],
                     "tconst", "next_tconst").select("tconst", "parent_tconst", "season_number",
                                                     "episode_number", "next_tconst")


def span_issues(series: DataFrame, episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Series rows whose end precedes their start, or with episodes dated
    before the start or after the end. Episodes are first reduced to counts
    per (series, year), so a huge series adds one row per year to the join.
    """
    ep_years = (episodes.select("parent_tconst", "tconst").distinct()
                .join(titles.select("tconst", F.col("start_year").alias("year")), "tconst")
                .where(F.col("year").isNotNull())
                .groupBy("parent_tconst", "year").agg(F.count(F.lit(1)).alias("n")))
    s = series.select("tconst", "start_year", "end_year").distinct()
    joined = s.join(ep_years, s["tconst"] == ep_years["parent_tconst"], "left")
    out = (joined.groupBy("tconst", "start_year", "end_year")
           .agg(F.coalesce(F.sum(F.when(F.col("year") < F.col("start_year"), F.col("n"))), F.lit(0))
                .cast("bigint").alias("episodes_before_start"),
                F.coalesce(F.sum(F.when(F.col("year") > F.col("end_year"), F.col("n"))), F.lit(0))
                .cast("bigint").alias("episodes_after_end"))
           .withColumn("end_before_start",
                       F.coalesce(F.col("end_year") < F.col("start_year"), F.lit(False))))
    return (out.where(F.col("end_before_start") | (F.col("episodes_before_start") > 0)
                      | (F.col("episodes_after_end") > 0))
            .select("tconst", "start_year", "end_year", "end_before_start", "episodes_before_start",
                    "episodes_after_end"))


def season_ratings(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (parent, season): rated episodes, total votes and vote-weighted
    mean rating, to show whether a series rises or falls season by season.
    """
    rated = (ratings.where(F.col("average_rating").isNotNull() & F.col("number_of_votes").isNotNull())
             .select("tconst", "average_rating", "number_of_votes").distinct())
    pairs = (episodes.where(F.col("season_number").isNotNull())
             .select("parent_tconst", "season_number", "tconst").distinct().join(rated, "tconst"))
    return (pairs.groupBy("parent_tconst", "season_number")
            .agg(F.count_distinct("tconst").alias("rated_episodes"),
                 F.sum("number_of_votes").cast("bigint").alias("total_votes"),
                 F.sum(F.col("average_rating") * F.col("number_of_votes")).alias("_weighted"))
            .select("parent_tconst", "season_number", "rated_episodes", "total_votes",
                    F.try_divide(F.col("_weighted"), F.col("total_votes").cast("double")).alias("weighted_rating")))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def season_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_ratings(episode_rows(spark, base_dir), load_clean(spark, base_dir, "title_ratings"))


def episodes_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_episode_counts(episode_rows(spark, base_dir), read_dump(spark, base_dir, "title_basics"))


def series_rating_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_rollup(episode_rows(spark, base_dir), load_clean(spark, base_dir, "title_ratings"))


def episode_numbering_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return numbering_gaps(episode_rows(spark, base_dir))


def season_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_gaps(episode_rows(spark, base_dir))


def next_episode_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_links(episode_rows(spark, base_dir))


def series_span_check(spark: SparkSession, base_dir: str) -> DataFrame:
    series = (load_clean(spark, base_dir, "title_basics")
              .where(F.col("title_type").isin("TvSeries", "TvMiniSeries") & is_title_key("tconst")))
    return span_issues(series, episode_rows(spark, base_dir), titles_by_key(spark, base_dir))


# Check SQL (DuckDB) for the jobs above.

def _with_episodes(body: str, *ctes: str) -> str:
    return check_sql(body, "episode_rows", *ctes)


EPISODES_PER_SERIES_SQL = _with_episodes(
    """SELECT parent_tconst, COUNT(DISTINCT tconst) AS episodes, COUNT(DISTINCT season_number) AS seasons,
       MAX(season_number) AS max_season, MAX(episode_number) AS max_episode,
       EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = e.parent_tconst) AS parent_found
FROM episode_rows e GROUP BY parent_tconst""")

SERIES_RATING_ROLLUP_SQL = _with_episodes(
    """WITH r AS (SELECT DISTINCT tconst, average_rating, number_of_votes FROM clean_title_ratings
      WHERE average_rating IS NOT NULL AND number_of_votes IS NOT NULL),
p AS (SELECT DISTINCT e.parent_tconst, e.tconst, r.average_rating, r.number_of_votes
      FROM (SELECT DISTINCT parent_tconst, tconst FROM episode_rows) e JOIN r ON e.tconst = r.tconst)
SELECT parent_tconst, COUNT(DISTINCT tconst) AS rated_episodes, CAST(SUM(number_of_votes) AS BIGINT) AS total_votes,
       CASE WHEN SUM(number_of_votes) = 0 THEN NULL
            ELSE SUM(average_rating * number_of_votes) / SUM(number_of_votes) END AS weighted_rating
FROM p GROUP BY parent_tconst""", "clean_title_ratings")

EPISODE_NUMBERING_GAPS_SQL = _with_episodes(
    """SELECT parent_tconst, season_number, MAX(episode_number) AS max_episode,
       COUNT(DISTINCT episode_number) AS present, MAX(episode_number) - COUNT(DISTINCT episode_number) AS missing
FROM episode_rows WHERE season_number IS NOT NULL AND episode_number >= 1 GROUP BY parent_tconst, season_number""")

SEASON_GAP_REPORT_SQL = _with_episodes(
    """SELECT s.parent_tconst, s.season_number, s.previous_season,
       s.season_number - 1 - COALESCE(s.previous_season, 0) AS skipped_seasons, g.missing AS missing_episodes
FROM (SELECT parent_tconst, season_number, lag(season_number) OVER (PARTITION BY parent_tconst ORDER BY season_number)
             AS previous_season
      FROM (SELECT DISTINCT parent_tconst, season_number FROM episode_rows WHERE season_number >= 1)) s
LEFT JOIN (SELECT parent_tconst, season_number, MAX(episode_number) - COUNT(DISTINCT episode_number) AS missing
           FROM episode_rows WHERE episode_number >= 1 GROUP BY ALL) g USING (parent_tconst, season_number)
WHERE s.season_number - 1 > COALESCE(s.previous_season, 0)""")

NEXT_EPISODE_LINKS_SQL = _with_episodes(
    """SELECT tconst, parent_tconst, season_number, episode_number,
       lead(tconst) OVER (PARTITION BY parent_tconst ORDER BY season_number, episode_number, tconst) AS next_tconst
FROM episode_rows WHERE season_number IS NOT NULL AND episode_number IS NOT NULL""")

SERIES_SPAN_CHECK_SQL = _with_episodes(
    """WITH s AS (SELECT DISTINCT tconst, start_year, end_year FROM clean_title_basics
      WHERE title_type IN ('TvSeries', 'TvMiniSeries') AND regexp_full_match(tconst, 'tt[0-9]+')),
ey AS (SELECT DISTINCT e.parent_tconst, e.tconst, t.start_year AS year
       FROM episode_rows e JOIN titles_by_key t ON e.tconst = t.tconst WHERE t.start_year IS NOT NULL),
c AS (SELECT s.tconst, s.start_year, s.end_year,
             COALESCE(s.end_year < s.start_year, FALSE) AS end_before_start,
             (SELECT COUNT(DISTINCT ey.tconst) FROM ey WHERE ey.parent_tconst = s.tconst
                AND ey.year < s.start_year) AS episodes_before_start,
             (SELECT COUNT(DISTINCT ey.tconst) FROM ey WHERE ey.parent_tconst = s.tconst
                AND ey.year > s.end_year) AS episodes_after_end
      FROM s)
SELECT * FROM c WHERE end_before_start OR episodes_before_start > 0 OR episodes_after_end > 0""".lstrip(),
    "clean_title_basics", "titles_by_key")

SEASON_RATING_TREND_SQL = _with_episodes(
    """WITH r AS (SELECT DISTINCT tconst, average_rating, number_of_votes FROM clean_title_ratings
      WHERE average_rating IS NOT NULL AND number_of_votes IS NOT NULL),
p AS (SELECT DISTINCT e.parent_tconst, e.season_number, e.tconst, r.average_rating, r.number_of_votes
      FROM (SELECT DISTINCT parent_tconst, season_number, tconst FROM episode_rows
            WHERE season_number IS NOT NULL) e JOIN r ON e.tconst = r.tconst)
SELECT parent_tconst, season_number, COUNT(DISTINCT tconst) AS rated_episodes,
       CAST(SUM(number_of_votes) AS BIGINT) AS total_votes,
       CASE WHEN SUM(number_of_votes) = 0 THEN NULL
            ELSE SUM(average_rating * number_of_votes) / SUM(number_of_votes) END AS weighted_rating
FROM p GROUP BY parent_tconst, season_number""", "clean_title_ratings")
