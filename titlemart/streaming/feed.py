"""The daily ratings feed as a Structured Streaming source.

Feed files land in a folder over time; each job here reads them as a stream,
keeps its progress in a checkpoint folder, and writes to a sink that is
exactly-once across restarts:

* ``dedup_stream`` passes every distinct feed row on once (streaming
  de-duplication without a watermark, into a file sink whose commit log hides
  files of unfinished batches);
* ``current_ratings_stream`` keeps the current rating per title (a streaming
  aggregation whose state holds one row per title, upserted into a table);
* ``daily_summary_stream`` keeps per-day counts of distinct rows, titles and
  late arrivals, recomputing only the days a batch touched;
* ``windowed_counts_stream`` counts rows per feed day with an event-time
  watermark for its state; rows that arrive too late are left out by their own arrival time.

Tables that are upserted are written as a new folder per batch and the
catalog entry is then pointed at it, so a batch stopped midway leaves the
previous version in place and a replayed batch rewrites the same rows. A batch
finds the version before it from these folders, not from the catalog, so a
lost catalog entry loses no row.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titlemart.plans.feed import parse_feed
from titlemart.sources.dumps import FEED_NAME, FEED_SCHEMA
from titlemart.sources.sinks import materialized, newest_version, publish_files, source_dir

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Stored distinct feed rows: partitioned by batch number, then snapshot day.
_STORED_SCHEMA = T.StructType([f for f in FEED_SCHEMA.fields if f.name != "snapshot_date"]
                              + [T.StructField("batch", T.LongType()),
                                 T.StructField("snapshot_date", T.DateType())])


def feed_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over feed files at ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def feed_glob(base_dir: str) -> str:
    """A glob matching the feed's single Parquet file in a dump folder."""
    return f"{base_dir.rstrip('/')}/{{{FEED_NAME}.parquet}}"


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replace_table(spark: SparkSession, table: str, df: DataFrame, root: str, batch_id: int) -> None:
    path = f"{root}/{table}/batch={batch_id}/try={time.time_ns()}"
    df.write.parquet(path)
    publish_files(spark, table, path)


def version_before(spark: SparkSession, table: str, root: str, batch_id: int, schema: T.StructType | str) -> DataFrame:
    """The table as the batches before this one left it; empty before the first."""
    path = newest_version(spark, f"{root}/{table}", batch_id)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def published(spark: SparkSession, table: str, root: str) -> DataFrame:
    """The newest version, published also when the run had no new files."""
    publish_files(spark, table, newest_version(spark, f"{root}/{table}"))
    return spark.table(table)


def dedup_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every distinct feed row to Parquet at ``sink`` exactly once.
    Rows are equal when all five columns are. There is no watermark, so a file
    that lands after newer ones loses no row; the state keeps every row's key.
    """
    distinct = stream.dropDuplicates(FEED_COLUMNS)
    run_to_end(distinct.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())


def current_ratings_stream(stream: DataFrame, table: str, root: str, checkpoint: str) -> None:
    """Upsert the current rating of each title into ``table``: per title the
    row of its latest snapshot day (then latest arrival, then most votes), so
    a late, older snapshot never replaces a newer one.
    """
    best = F.max_by(F.struct("snapshot_date", "average_rating", "number_of_votes", "loaded_at"),
                    F.struct("snapshot_date", "loaded_at", "number_of_votes"))
    current = (parse_feed(stream).groupBy("tconst").agg(best.alias("b"))
               .select("tconst", "b.snapshot_date", "b.average_rating", "b.number_of_votes", "b.loaded_at"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = version_before(spark, table, root, batch_id, batch.schema)
        batch = materialized(batch, "feed-changes")  # read twice; the stateful step runs once
        merged = previous.join(batch.select("tconst"), "tconst", "left_anti").unionByName(batch)
        replace_table(spark, table, merged, root, batch_id)

    run_to_end(current.writeStream.foreachBatch(upsert).outputMode("update")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _summarize(rows: DataFrame) -> DataFrame:
    delay = F.datediff(utc_date("loaded_at"), F.col("snapshot_date"))
    return rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tconst").alias("titles"),
        F.count_if(delay > 0).alias("late_rows"),
        F.coalesce(F.max(F.greatest(delay, F.lit(0))), F.lit(0)).cast("int").alias("max_delay_days"))


def daily_summary_stream(stream: DataFrame, table: str, root: str, checkpoint: str) -> None:
    """Keep (snapshot_date, rows, titles, late_rows, max_delay_days) over
    distinct feed rows in ``table``. Each batch's rows are stored under
    their batch number and day (a replayed batch adds repeats, which do not count); only the days a batch touched are
    recounted, reading only those days' folders. Late rows are counted,
    never dropped.
    """
    rows_dir = f"{root}/rows"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("append").partitionBy("snapshot_date").parquet(f"{rows_dir}/batch={batch_id}")
        # The days a batch touches: a handful of dates, bounded by the
        # calendar, read back so the recount prunes to those folders.
        written = spark.read.schema(_STORED_SCHEMA).parquet(rows_dir).where(F.col("batch") == batch_id)
        days = [r[0] for r in written.select("snapshot_date").distinct().collect()]
        stored = (spark.read.schema(_STORED_SCHEMA).parquet(rows_dir)
                  .where(F.col("snapshot_date").isin(days) & (F.col("batch") <= batch_id))
                  .drop("batch").distinct())
        fresh = _summarize(stored)
        previous = version_before(spark, table, root, batch_id, fresh.schema)
        merged = previous.where(~F.col("snapshot_date").isin(days)).unionByName(fresh)
        replace_table(spark, table, merged, root, batch_id)

    run_to_end(stream.writeStream.foreachBatch(upsert).outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def windowed_counts_stream(stream: DataFrame, table: str, root: str, checkpoint: str,
                           lateness: str = "3 days") -> None:
    """Rows per feed day, counted on event time (the snapshot day). A row
    that arrives more than ``lateness`` after the end of its day is too late
    and is dropped; the rule looks at the row's own arrival time, so the
    counts do not depend on how the stream is cut into batches. The same
    ``lateness`` is the event-time watermark that lets Spark drop the state
    of closed days. Windows are upserted into ``table`` as they change.
    """
    event = F.timestamp_seconds(F.unix_date("snapshot_date").cast("bigint") * F.lit(86_400))
    deadline = event + F.expr("INTERVAL 1 DAY") + F.expr(f"INTERVAL {lateness}")
    counts = (stream.withColumn("event_time", event)
              .where(F.col("loaded_at") <= deadline)
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(utc_date("w.start").alias("window_start"),
                      utc_date("w.end").alias("window_end"), "rows"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = version_before(spark, table, root, batch_id, batch.schema)
        batch = materialized(batch, "feed-changes")
        merged = previous.join(batch.select("window_start"), "window_start", "left_anti").unionByName(batch)
        replace_table(spark, table, merged, root, batch_id)

    run_to_end(counts.writeStream.foreachBatch(upsert).outputMode("update")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Jobs over the dumps, as (spark, base_dir) -> DataFrame. Each keeps its
# sink, tables and progress in one folder per source under the session's shared
# folder; a further run reads only files that landed since.

def progress_dir(spark: SparkSession, label: str, base_dir: str) -> str:
    """The folder a job keeps for the feed in ``base_dir``. A stream knows files
    by path alone, so a feed that is a single file has a folder for each length
    and modification time: replaced in place, it is read whole.
    """
    root = source_dir(spark, label, base_dir)
    single = (spark.read.format("binaryFile").load(feed_glob(base_dir))
              .where(F.col("path").endswith(f"/{FEED_NAME}.parquet"))
              .select("length", F.unix_micros("modificationTime").alias("modified")).first())
    return f"{root}/{single.length}-{single.modified}" if single else root


def feed_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    root = progress_dir(spark, "feed-dedup", base_dir)
    dedup_stream(feed_source(spark, feed_glob(base_dir)), f"{root}/rows", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/rows")


def ratings_current_from_feed(spark: SparkSession, base_dir: str, table: str = "current_ratings") -> DataFrame:
    root = progress_dir(spark, "feed-current", base_dir)
    current_ratings_stream(feed_source(spark, feed_glob(base_dir)), table, root, f"{root}/checkpoint")
    return published(spark, table, root)


def feed_daily_summary(spark: SparkSession, base_dir: str, table: str = "feed_daily_summary") -> DataFrame:
    root = progress_dir(spark, "feed-summary", base_dir)
    daily_summary_stream(feed_source(spark, feed_glob(base_dir)), table, root, f"{root}/checkpoint")
    return published(spark, table, root)


def feed_windowed_counts_with_watermark(spark: SparkSession, base_dir: str,
                                        table: str = "feed_windowed_counts") -> DataFrame:
    root = progress_dir(spark, "feed-windows", base_dir)
    windowed_counts_stream(feed_source(spark, feed_glob(base_dir)), table, root, f"{root}/checkpoint")
    return published(spark, table, root)


# Check SQL (DuckDB) for the jobs above, over the whole feed read at once.

FEED_DEDUP_STREAM_SQL = (
    "SELECT DISTINCT snapshot_date, tconst, averageRating, numVotes, timezone('UTC', loaded_at) AS loaded_at "
    "FROM ratings_daily")

RATINGS_CURRENT_FROM_FEED_SQL = """WITH parsed AS (
  SELECT snapshot_date, tconst,
         CASE WHEN regexp_full_match(averageRating, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(averageRating AS DOUBLE) END AS average_rating,
         CASE WHEN regexp_full_match(numVotes, '[+-]?[0-9]+') THEN TRY_CAST(numVotes AS INTEGER) END
              AS number_of_votes,
         timezone('UTC', loaded_at) AS loaded_at
  FROM ratings_daily)
SELECT tconst, snapshot_date, average_rating, number_of_votes, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst
            ORDER BY snapshot_date DESC, loaded_at DESC, number_of_votes DESC NULLS LAST) AS _r FROM parsed)
WHERE _r = 1"""

FEED_DAILY_SUMMARY_SQL = """WITH d AS (
  SELECT DISTINCT snapshot_date, tconst, averageRating, numVotes, timezone('UTC', loaded_at) AS loaded_at
  FROM ratings_daily)
SELECT snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT tconst) AS titles,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) > snapshot_date) AS late_rows,
       CAST(COALESCE(MAX(GREATEST(date_diff('day', snapshot_date, CAST(loaded_at AS DATE)), 0)), 0) AS INTEGER)
         AS max_delay_days
FROM d GROUP BY snapshot_date"""
