"""A dashboard table per genre, kept up to date while the ratings feed streams in.

A title counts with its newest rating only. When a newer one arrives, the board
takes back what the title had added and adds the new values. What each
title added is stored with the batch that changed it, so the next batches know
what to take back, and a replayed batch finds the board as it was before.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.plans.charts import title_genres
from titlemart.plans.clean import check_sql, load_clean
from titlemart.plans.feed import FEED_ROWS_SQL, parse_feed
from titlemart.streaming.feed import feed_glob, feed_source, progress_dir, published, replace_table, run_to_end, version_before

ADDED = ("tconst string, genres array<string>, snapshot_date date, votes long, weighted decimal(24,6), "
         "titles long, batch long, try long")
BOARD = "genre string, titles long, total_votes long, weighted decimal(38,6), last_snapshot date"


def genre_board_stream(stream: DataFrame, titles: DataFrame, table: str, root: str, checkpoint: str) -> None:
    """Keep ``table`` (genre, titles, total_votes, weighted, last_snapshot) over
    the newest rating of each title; ``weighted`` is the exact sum of rating times
    votes. ``titles`` holds (tconst, genre) pairs; a title keeps the genres it had
    when its rating last changed. Order, repeats and batching of the feed do not matter.
    """
    newest = F.max_by(F.struct("snapshot_date", "average_rating", "number_of_votes"), F.struct("snapshot_date", "loaded_at", "number_of_votes"))
    current = (parse_feed(stream).where("tconst IS NOT NULL AND average_rating IS NOT NULL AND number_of_votes IS NOT NULL")
               .groupBy("tconst").agg(newest.alias("now")))
    genres = titles.groupBy("tconst").agg(F.collect_list("genre").alias("genres"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        votes = F.col("now.number_of_votes").cast("long")
        path = f"{root}/added/batch={batch_id}/try={time.time_ns()}"
        (batch.join(genres, "tconst").select("tconst", "genres", "now.snapshot_date", votes.alias("votes"),
                                             (F.col("now.average_rating").cast("decimal(14,6)") * votes).cast("decimal(24,6)").alias("weighted"),
                                             F.lit(1).cast("long").alias("titles")).write.parquet(path))
        added = spark.read.schema(", ".join(ADDED.split(", ")[:-2])).parquet(path)
        # What these titles added last, in an earlier batch. Of a batch that was tried again, all tries hold the same.
        earlier = (spark.read.schema(ADDED).parquet(f"{root}/added").where(F.col("batch") < batch_id)
                   .join(added.select("tconst"), "tconst", "left_semi")
                   .groupBy("tconst").agg(F.max_by(F.struct("genres", "snapshot_date", "votes", "weighted", "titles"), F.struct("batch", "try")).alias("e"))
                   .select("tconst", "e.genres", "e.snapshot_date", (-F.col("e.votes")).alias("votes"),
                           (-F.col("e.weighted")).cast("decimal(24,6)").alias("weighted"), (-F.col("e.titles")).alias("titles")))
        change = added.unionByName(earlier).select(F.explode("genres").alias("genre"), "titles", F.col("votes").alias("total_votes"),
                                                   F.col("weighted").cast("decimal(38,6)").alias("weighted"), F.col("snapshot_date").alias("last_snapshot"))
        before = version_before(spark, table, root, batch_id, BOARD)
        # A title's newest day never moves back, so the newest day of a genre is that of any row seen.
        board = before.unionByName(change).groupBy("genre").agg(
            F.sum("titles").alias("titles"), F.sum("total_votes").alias("total_votes"),
            F.sum("weighted").cast("decimal(38,6)").alias("weighted"), F.max("last_snapshot").alias("last_snapshot")).where("titles > 0")
        replace_table(spark, table, board.coalesce(1), root, batch_id)

    run_to_end(current.writeStream.foreachBatch(upsert).outputMode("update")
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def live_genre_board(spark: SparkSession, base_dir: str, table: str = "genre_board") -> DataFrame:
    """The board over the feed in ``base_dir``. A further call reads only feed files that landed since."""
    root = progress_dir(spark, "genre-board", base_dir)
    titles = title_genres(load_clean(spark, base_dir, "title_basics"))
    genre_board_stream(feed_source(spark, feed_glob(base_dir)), titles, table, root, f"{root}/checkpoint")
    return published(spark, table, root).select("genre", "titles", "total_votes", F.when(F.col("total_votes") != 0, F.col("weighted").cast("double") / F.col("total_votes"))
                        .alias("weighted_rating"), "last_snapshot")


# Check SQL (DuckDB) for the job above, over the whole feed read at once.

LIVE_GENRE_BOARD_SQL = check_sql(FEED_ROWS_SQL + """, c AS (
  SELECT * FROM rows WHERE average_rating IS NOT NULL AND number_of_votes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY snapshot_date DESC) = 1),
g AS (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM clean_title_basics WHERE genres IS NOT NULL)
SELECT genre, COUNT(*) AS titles, CAST(SUM(number_of_votes) AS BIGINT) AS total_votes,
       SUM(average_rating * number_of_votes) / NULLIF(SUM(number_of_votes), 0) AS weighted_rating, MAX(snapshot_date) AS last_snapshot
FROM c JOIN g USING (tconst) GROUP BY genre""", "clean_title_basics")
