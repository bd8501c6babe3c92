"""Reports that follow the ratings feed over time: weekly charts, surges of
votes, and daily figures next to their later corrections.

A title keeps its latest rating until a newer one comes. Instead of one row per
title and day, each rating counts for a span of days, and totals come from what
starts and what ends on a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlemart.functions.text import split_list
from titlemart.operators.ranking import top_n_per_group
from titlemart.plans.clean import check_sql, load_clean
from titlemart.plans.feed import FEED_ROWS_SQL, snapshot_rows
from titlemart.sources.dumps import read_feed

CHART_SIZE = 250
CHART_VOTES = 1_000  # least votes to be ranked, and the weight of the mean rating of all movies
SURGE_VOTES = 100
SURGE_POINTS = 2
ROUNDING = "0.05"  # published ratings have one decimal
EXACT = "decimal(16,6)"


def rated_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that have both values, one per title and day."""
    return snapshot_rows(feed).where("average_rating IS NOT NULL AND number_of_votes IS NOT NULL")


def title_genres(titles: DataFrame) -> DataFrame:
    """(tconst, genre) of clean title rows, each pair once."""
    return titles.where("tconst IS NOT NULL").select("tconst", F.explode(split_list("genres")).alias("genre")).distinct()


def weekly_chart(feed: DataFrame, movies: DataFrame, size: int = CHART_SIZE, least_votes: int = CHART_VOTES) -> DataFrame:
    """The ``size`` best movies at the end of each week (Sunday) that has feed
    rows. Ratings are drawn towards the mean of all movies by ``least_votes``
    votes. ``movies`` holds (tconst, primary_title) rows; the smallest title counts.
    """
    sunday = F.date_add(F.date_trunc("week", "snapshot_date").cast("date"), 6)
    # One row per week: as many as the feed has weeks.
    charts = feed.where("snapshot_date IS NOT NULL").select(sunday.alias("chart_date")).distinct()
    charts = charts.withColumn("_chart", F.row_number().over(Window.orderBy("chart_date")))
    names = movies.where("tconst IS NOT NULL").groupBy("tconst").agg(F.min("primary_title").alias("primary_title"))
    latest = F.max_by(F.struct("average_rating", "number_of_votes"), "snapshot_date")
    ratings = (rated_rows(feed).join(names.select("tconst"), "tconst").groupBy("tconst", sunday.alias("chart_date"))
               .agg(latest.alias("now")).select("tconst", "chart_date", "now.*").join(F.broadcast(charts), "chart_date"))
    by_title = Window.partitionBy("tconst").orderBy("_chart")
    exact = F.col("average_rating").cast(EXACT)
    ratings = ratings.withColumns({"_exact": exact, "_before": F.lag(exact).over(by_title), "_until": F.lead("_chart").over(by_title)})
    # The mean of all movies: the sum and the number change by what is new in a week.
    change = ratings.groupBy("_chart").agg(F.sum(F.col("_exact") - F.coalesce("_before", F.lit(0))).alias("_sum"),
                                           F.count_if(F.col("_before").isNull()).alias("_n"))
    so_far = Window.orderBy("_chart").rowsBetween(Window.unboundedPreceding, 0)
    means = charts.join(change, "_chart", "left").select(
        "_chart", "chart_date", (F.sum("_sum").over(so_far).cast("double") / F.sum("_n").over(so_far)).alias("_mean"))
    v, m = F.col("number_of_votes"), F.lit(least_votes)
    last_chart = charts.agg(F.max("_chart").alias("_last"))
    ranked = (ratings.where(v >= least_votes).drop("chart_date").crossJoin(F.broadcast(last_chart))  # one row
              .withColumn("_chart", F.explode(F.sequence("_chart", F.coalesce(F.col("_until") - 1, "_last"))))
              .join(F.broadcast(means), "_chart")
              .withColumn("weighted_rating", (v * F.col("average_rating") + m * F.col("_mean")) / (v + m)))
    best = top_n_per_group(ranked, ["chart_date"], [F.col("weighted_rating").desc(), v.desc(), F.col("tconst").asc()], size)
    listed = Window.partitionBy("tconst").orderBy("_chart")
    return (best.withColumns({
        "previous_rank": F.when(F.lag("_chart").over(listed) == F.col("_chart") - 1, F.lag("rank").over(listed)),
        "weeks_on_chart": F.row_number().over(listed).cast("long")}).join(names, "tconst")
            .select("chart_date", "rank", "tconst", "primary_title", "average_rating", "number_of_votes", "weighted_rating",
                    "previous_rank", "weeks_on_chart"))


def vote_surges(feed: DataFrame, least_votes: int = SURGE_VOTES, points: int = SURGE_POINTS) -> DataFrame:
    """Feed rows that gained at least ``least_votes`` votes whose mean must lie
    ``points`` or more from the title's rating before. The mean of the new
    votes is only known between two bounds, as published ratings are rounded;
    both are compared as exact decimals, without a division."""
    by_title = Window.partitionBy("tconst").orderBy("snapshot_date")
    r, v, half = F.col("average_rating").cast(EXACT), F.col("number_of_votes").cast("decimal(10,0)"), F.lit(ROUNDING).cast("decimal(2,2)")
    now = rated_rows(feed).withColumns({"_r1": r, "_v1": v, "_before": F.lag(F.struct(
        "snapshot_date", "average_rating", r.alias("r"), v.alias("v"))).over(by_title)})
    r0, v0, r1, v1 = F.col("_before.r"), F.col("_before.v"), F.col("_r1"), F.col("_v1")
    gained = v1 - v0
    sums = now.where(gained >= least_votes).withColumns({
        "_low": (r1 - half) * v1 - (r0 + half) * v0, "_high": (r1 + half) * v1 - (r0 - half) * v0})
    direction = (F.when(F.col("_high") <= (r0 - points) * gained, "down").when(F.col("_low") >= (r0 + points) * gained, "up"))
    return sums.withColumn("direction", direction).where("direction IS NOT NULL").select(
        "tconst", "snapshot_date", F.col("_before.snapshot_date").alias("previous_date"), F.col("_before.average_rating").alias("rating_before"),
        F.col("average_rating").alias("rating_after"), gained.cast("long").alias("votes_gained"),
        (F.col("_low").cast("double") / gained.cast("double")).alias("new_mean_low"),
        (F.col("_high").cast("double") / gained.cast("double")).alias("new_mean_high"), "direction")


def restated_figures(feed: DataFrame, genres: DataFrame) -> DataFrame:
    """Per day and genre: titles, votes and mean rating as known at the end of
    that day (``shown``), and with rows that arrived later (``corrected``)."""
    arrival = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    by_title = Window.partitionBy("tconst").orderBy("snapshot_date")
    later = by_title.rowsBetween(1, Window.unboundedFollowing)
    rows = (rated_rows(feed).withColumn("_known", F.greatest("snapshot_date", arrival))
            .withColumns({"_next": F.lead("snapshot_date").over(by_title), "_next_known": F.min("_known").over(later)}))
    # A rating counts from the day it is known until a newer one is.
    span = lambda name, since, until: F.struct(F.lit(name).alias("name"), since.alias("since"), until.alias("until"))
    spans = rows.select("tconst", "average_rating", "number_of_votes", F.explode(F.array(
        span("corrected", F.col("snapshot_date"), F.col("_next")),
        span("shown", F.col("_known"), F.col("_next_known")))).alias("s")).where("s.until IS NULL OR s.until > s.since")
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("sign"))
    changes = (spans.select("tconst", "s.name", F.col("number_of_votes").cast("long").alias("v"),
                            (F.col("average_rating").cast(EXACT) * F.col("number_of_votes")).alias("rv"),
                            F.explode(F.array(change(F.col("s.since"), 1), change(F.col("s.until"), -1))).alias("c"))
               .where("c.day IS NOT NULL").join(genres, "tconst"))
    total = lambda name, value, alias: F.sum(F.when(F.col("name") == name, value * F.col("c.sign")).otherwise(0)).alias(alias)
    sums = [f(name, value, f"{name}_{what}") for name in ("shown", "corrected") for f, value, what in (
        (total, F.lit(1), "titles"), (total, F.col("v"), "votes"), (total, F.col("rv"), "sum"))]
    daily = changes.groupBy("genre", F.col("c.day").alias("day")).agg(*sums)
    # From here on, one row per genre and day at most.
    by_genre = Window.partitionBy("genre").orderBy("day")
    so_far = by_genre.rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("genre", "day", F.lead("day").over(by_genre).alias("next"),
                           *[F.sum(c).over(so_far).alias(c) for c in daily.columns[2:]])
    last = feed.agg(F.max("snapshot_date").alias("last"))
    until = F.least(F.coalesce(F.date_sub("next", 1), "last"), "last")
    whole = (running.crossJoin(F.broadcast(last)).where(F.col("day") <= F.col("last"))  # one row
             .where("corrected_titles > 0").withColumn("as_of_date", F.explode(F.sequence("day", until))))
    figures = lambda name: (F.col(f"{name}_titles").cast("long").alias(f"{name}_titles"), F.col(f"{name}_votes").cast("long").alias(f"{name}_votes"),
                            F.when(F.col(f"{name}_votes") != 0, F.col(f"{name}_sum").cast("double") / F.col(f"{name}_votes")).alias(f"{name}_rating"))
    return whole.select("as_of_date", "genre", *figures("shown"), *figures("corrected"))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def weekly_top_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_chart(read_feed(spark, base_dir), load_clean(spark, base_dir, "title_basics").where("title_type = 'Movie'"))


def suspicious_vote_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    return vote_surges(read_feed(spark, base_dir))


def feed_figures_restated(spark: SparkSession, base_dir: str) -> DataFrame:
    return restated_figures(read_feed(spark, base_dir), title_genres(load_clean(spark, base_dir, "title_basics")))


# Check SQL (DuckDB) for the jobs above.

_RATED = FEED_ROWS_SQL + """, f AS (SELECT * FROM rows WHERE average_rating IS NOT NULL AND number_of_votes IS NOT NULL)
"""

WEEKLY_TOP_CHART_SQL = check_sql(_RATED + """, movie AS (
  SELECT tconst, MIN(primary_title) AS primary_title FROM clean_title_basics
  WHERE title_type = 'Movie' AND tconst IS NOT NULL GROUP BY tconst),
charts AS (SELECT DISTINCT CAST(date_trunc('week', snapshot_date) AS DATE) + 6 AS chart_date FROM ratings_daily),
numbered AS (SELECT chart_date, row_number() OVER (ORDER BY chart_date) AS n FROM charts),
latest AS (SELECT n, chart_date, tconst, primary_title, average_rating, number_of_votes
           FROM f JOIN movie USING (tconst) JOIN numbered ON snapshot_date <= chart_date
           QUALIFY row_number() OVER (PARTITION BY chart_date, tconst ORDER BY snapshot_date DESC) = 1),
mean AS (SELECT n, AVG(average_rating) AS c FROM latest GROUP BY n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY n ORDER BY weighted_rating DESC, number_of_votes DESC, tconst) AS rank
           FROM (SELECT latest.*, (number_of_votes * average_rating + 1000 * c) / (number_of_votes + 1000) AS weighted_rating
                 FROM latest JOIN mean USING (n) WHERE number_of_votes >= 1000) QUALIFY rank <= 250)
SELECT a.chart_date, CAST(a.rank AS INTEGER) AS rank, a.tconst, a.primary_title, a.average_rating, a.number_of_votes,
       a.weighted_rating, CAST(b.rank AS INTEGER) AS previous_rank,
       (SELECT COUNT(*) FROM ranked x WHERE x.tconst = a.tconst AND x.n <= a.n) AS weeks_on_chart
FROM ranked a LEFT JOIN ranked b ON b.tconst = a.tconst AND b.n = a.n - 1""", "clean_title_basics")

SUSPICIOUS_VOTE_SURGES_SQL = _RATED + """, p AS (
  SELECT tconst, snapshot_date, lag(snapshot_date) OVER w AS previous_date, lag(average_rating) OVER w AS rating_before,
         average_rating AS rating_after, CAST(number_of_votes AS BIGINT) AS v1, CAST(lag(number_of_votes) OVER w AS BIGINT) AS v0
  FROM f WINDOW w AS (PARTITION BY tconst ORDER BY snapshot_date)),
s AS (SELECT *, v1 - v0 AS g, CAST(rating_before AS DECIMAL(10, 3)) AS r0,
             (CAST(rating_after AS DECIMAL(10, 3)) - 0.05) * v1 - (CAST(rating_before AS DECIMAL(10, 3)) + 0.05) * v0 AS low,
             (CAST(rating_after AS DECIMAL(10, 3)) + 0.05) * v1 - (CAST(rating_before AS DECIMAL(10, 3)) - 0.05) * v0 AS high
      FROM p WHERE v1 - v0 >= 100)
SELECT tconst, snapshot_date, previous_date, rating_before, rating_after, g AS votes_gained,
       CAST(low AS DOUBLE) / g AS new_mean_low, CAST(high AS DOUBLE) / g AS new_mean_high,
       CASE WHEN high <= (r0 - 2) * g THEN 'down' ELSE 'up' END AS direction
FROM s WHERE high <= (r0 - 2) * g OR low >= (r0 + 2) * g"""

FEED_FIGURES_RESTATED_SQL = check_sql(_RATED + """, days AS (
  SELECT CAST(unnest(generate_series(MIN(snapshot_date), MAX(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS d FROM ratings_daily),
g AS (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM clean_title_basics WHERE genres IS NOT NULL),
corrected AS (SELECT d, tconst, average_rating AS r, number_of_votes AS v FROM f JOIN days ON snapshot_date <= d
              QUALIFY row_number() OVER (PARTITION BY d, tconst ORDER BY snapshot_date DESC) = 1),
shown AS (SELECT d, tconst, average_rating AS r, number_of_votes AS v FROM f
          JOIN days ON snapshot_date <= d AND CAST(timezone('UTC', loaded_at) AS DATE) <= d
          QUALIFY row_number() OVER (PARTITION BY d, tconst ORDER BY snapshot_date DESC) = 1),
c AS (SELECT d, genre, COUNT(*) AS n, SUM(v) AS v, SUM(r * v) AS rv FROM corrected JOIN g USING (tconst) GROUP BY ALL),
s AS (SELECT d, genre, COUNT(*) AS n, SUM(v) AS v, SUM(r * v) AS rv FROM shown JOIN g USING (tconst) GROUP BY ALL)
SELECT c.d AS as_of_date, c.genre, COALESCE(s.n, 0) AS shown_titles, CAST(COALESCE(s.v, 0) AS BIGINT) AS shown_votes,
       s.rv / NULLIF(s.v, 0) AS shown_rating, c.n AS corrected_titles, CAST(c.v AS BIGINT) AS corrected_votes,
       c.rv / NULLIF(c.v, 0) AS corrected_rating
FROM c LEFT JOIN s ON s.d = c.d AND s.genre = c.genre""", "clean_title_basics")
