"""Streaming feed jobs: results over the whole feed, restarts from saved
progress, and rows dropped behind the watermark.
"""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from compare import assert_same, duck
from titlemart.sources.dumps import FEED_SCHEMA
from titlemart.streaming import board
from titlemart.streaming import feed as sf


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sf.feed_dedup_stream, sf.FEED_DEDUP_STREAM_SQL),
    (sf.ratings_current_from_feed, sf.RATINGS_CURRENT_FROM_FEED_SQL),
    (sf.feed_daily_summary, sf.FEED_DAILY_SUMMARY_SQL),
], ids=["dedup", "current", "summary"])
def test_stream_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def _rows(day, tconst, rating, votes, arrival):
    return (day, tconst, rating, votes, arrival)


_ARRIVAL = [1_790_000_000]


def _write(spark, folder, name, rows):
    """Write one feed file; files get increasing modification times, which
    the file source uses as arrival order.
    """
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(path)
    _ARRIVAL[0] += 60
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (_ARRIVAL[0], _ARRIVAL[0]))


def test_dedup_restart_keeps_each_row_once(spark):
    work = tempfile.mkdtemp(prefix="feed-restart-")
    src = os.path.join(work, "in")
    d1, d2 = dt.date(2026, 11, 1), dt.date(2026, 11, 2)
    t1 = dt.datetime(2026, 11, 1, 13, 0)
    t2 = dt.datetime(2026, 11, 2, 13, 5)
    first = [_rows(d1, "tt1", "7.0", "10", t1), _rows(d1, "tt1", "7.0", "10", t1), _rows(d1, "tt2", None, "\\N", t1)]
    second = [_rows(d2, "tt1", "7.1", "12", t2), _rows(d2, "tt1", "7.1", "12", t2), _rows(d1, "tt2", None, "\\N", t1)]
    _write(spark, src, "day1", first)
    sink, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    sf.dedup_stream(sf.feed_source(spark, f"{src}/*"), sink, ck)
    assert spark.read.parquet(sink).count() == 2
    _write(spark, src, "day2", second)
    sf.dedup_stream(sf.feed_source(spark, f"{src}/*"), sink, ck)
    got = sorted((r.snapshot_date, r.tconst, r.numVotes) for r in spark.read.parquet(sink).collect())
    assert got == [(d1, "tt1", "10"), (d1, "tt2", "\\N"), (d2, "tt1", "12")]


def test_summary_restart_does_not_double_count(spark):
    work = tempfile.mkdtemp(prefix="feed-summary-")
    src = os.path.join(work, "in")
    d1 = dt.date(2026, 11, 1)
    _write(spark, src, "a", [_rows(d1, "tt1", "7.0", "10", dt.datetime(2026, 11, 1, 13)),
                             _rows(d1, "tt2", "6.0", "8", dt.datetime(2026, 11, 4, 9))])
    ck = os.path.join(work, "ck")
    sf.daily_summary_stream(sf.feed_source(spark, f"{src}/*"), "summary_restart_test", work, ck)
    _write(spark, src, "b", [_rows(d1, "tt3", "5.0", "7", dt.datetime(2026, 11, 6, 9)),
                             _rows(d1, "tt1", "7.0", "10", dt.datetime(2026, 11, 1, 13))])
    sf.daily_summary_stream(sf.feed_source(spark, f"{src}/*"), "summary_restart_test", work, ck)
    rows = spark.table("summary_restart_test").collect()
    assert [(r.snapshot_date, r.rows, r.titles, r.late_rows, r.max_delay_days) for r in rows] == [(d1, 3, 3, 2, 5)]


def test_current_rating_ignores_late_older_snapshot(spark):
    work = tempfile.mkdtemp(prefix="feed-current-")
    src = os.path.join(work, "in")
    _write(spark, src, "a", [_rows(dt.date(2026, 11, 5), "tt1", "8.0", "20", dt.datetime(2026, 11, 5, 13))])
    _write(spark, src, "b", [_rows(dt.date(2026, 11, 3), "tt1", "7.0", "15", dt.datetime(2026, 11, 8, 13))])
    sf.current_ratings_stream(sf.feed_source(spark, f"{src}/*", max_files_per_trigger=1), "current_test", work,
                              os.path.join(work, "ck"))
    rows = spark.table("current_test").collect()
    assert [(r.tconst, r.snapshot_date, r.number_of_votes) for r in rows] == [("tt1", dt.date(2026, 11, 5), 20)]


def test_windowed_counts_drop_rows_behind_watermark(spark):
    work = tempfile.mkdtemp(prefix="feed-windows-")
    src = os.path.join(work, "in")
    _write(spark, src, "a", [_rows(dt.date(2026, 11, 1), "tt1", "7.0", "10", dt.datetime(2026, 11, 1, 13))])
    _write(spark, src, "b", [_rows(dt.date(2026, 11, 10), "tt1", "7.0", "11", dt.datetime(2026, 11, 10, 13))])
    # A row for 1 November arriving after the 10th has been seen: 9 days late.
    _write(spark, src, "c", [_rows(dt.date(2026, 11, 1), "tt2", "6.0", "5", dt.datetime(2026, 11, 11, 13))])
    sf.windowed_counts_stream(sf.feed_source(spark, f"{src}/*", max_files_per_trigger=1), "windows_test", work,
                              os.path.join(work, "ck"), lateness="3 days")
    got = sorted((r.window_start, r.rows) for r in spark.table("windows_test").collect())
    assert got == [(dt.date(2026, 11, 1), 1), (dt.date(2026, 11, 10), 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windowed_counts_over_whole_feed(spark, data_root, folder):
    import pandas as pd
    base = f"{data_root}/{folder}"
    feed = spark.read.parquet(f"{base}/ratings_daily.parquet").toPandas()
    day_start = pd.to_datetime(feed.snapshot_date)
    arrival = pd.to_datetime(feed.loaded_at, utc=True).dt.tz_localize(None)
    kept = feed[arrival <= day_start + pd.Timedelta(days=1) + pd.Timedelta(days=3)]
    want = {d: int(n) for d, n in kept.groupby("snapshot_date").size().items()}
    got = {r.window_start: r.rows for r in sf.feed_windowed_counts_with_watermark(spark, base).collect()}
    assert got == want
    for r in sf.feed_windowed_counts_with_watermark(spark, base).collect():
        assert r.window_end == r.window_start + dt.timedelta(days=1)


def test_restart_without_catalog_entry_keeps_all_rows(spark):
    work = tempfile.mkdtemp(prefix="feed-lost-entry-")
    src, ck = os.path.join(work, "in"), os.path.join(work, "ck")
    run = lambda: sf.current_ratings_stream(sf.feed_source(spark, f"{src}/*"), "lost_entry_test", work, ck)
    _write(spark, src, "a", [_rows(dt.date(2026, 11, 5), "tt1", "8.0", "20", dt.datetime(2026, 11, 5, 13))])
    run()
    spark.sql("DROP TABLE lost_entry_test")
    _write(spark, src, "b", [_rows(dt.date(2026, 11, 6), "tt2", "7.0", "15", dt.datetime(2026, 11, 6, 13))])
    run()
    assert sorted(r.tconst for r in spark.table("lost_entry_test").collect()) == ["tt1", "tt2"]


def test_second_call_resumes_with_new_files_only(spark, data_root):
    base = f"{data_root}/odd"
    first = sf.ratings_current_from_feed(spark, base)
    files, rows = first.inputFiles(), sorted(map(tuple, first.collect()), key=str)
    again = sf.ratings_current_from_feed(spark, base)
    assert again.inputFiles() == files
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_late_file_loses_no_row(spark):
    work = tempfile.mkdtemp(prefix="feed-late-")
    src = os.path.join(work, "in")
    source = lambda: sf.feed_source(spark, f"{src}/*", max_files_per_trigger=1)
    for name, day in (("new", 9), ("old", 2), ("newer", 10)):
        _write(spark, src, name, [_rows(dt.date(2026, 11, day), "tt1", "8.0", "20", dt.datetime(2026, 11, day, 13))])
    sf.dedup_stream(source(), f"{work}/out", f"{work}/ck")
    sf.daily_summary_stream(source(), "late_file_test", work, f"{work}/ck2")
    assert spark.read.parquet(f"{work}/out").count() == 3
    assert spark.table("late_file_test").count() == 3


@pytest.mark.parametrize("job", [sf.feed_dedup_stream, sf.ratings_current_from_feed, sf.feed_daily_summary,
                                 sf.feed_windowed_counts_with_watermark])
def test_feed_file_replaced_in_place_is_read_whole(spark, job):
    work = tempfile.mkdtemp(prefix="feed-replaced-")
    for name, days in (("old", [1]), ("new", [1, 2, 3])):
        _write(spark, f"{work}/made", name, [_rows(dt.date(2026, 11, d), f"tt{d}", "8.0", "20", dt.datetime(2026, 11, d, 13))
                                             for d in days])
        part, = (f for f in os.listdir(f"{work}/made/{name}") if f.endswith(".parquet"))
        shutil.copy2(f"{work}/made/{name}/{part}", f"{work}/ratings_daily.parquet")
        assert job(spark, work).count() == len(days)


def test_genre_board_takes_back_earlier_ratings(spark, tmp_path):
    src, root, day = str(tmp_path / "in"), str(tmp_path / "board"), lambda n: dt.date(2026, 11, n)
    at = dt.datetime(2026, 11, 9, 13, 0)
    titles = spark.createDataFrame([("tt1", "Drama"), ("tt1", "War"), ("tt2", "Drama"), ("tt3", "News")], "tconst string, genre string")

    def run():
        board.genre_board_stream(sf.feed_source(spark, f"{src}/*", 1), titles, "board_test", root, f"{root}/checkpoint")
        return {r["genre"]: (r["titles"], r["total_votes"], float(r["weighted"]), r["last_snapshot"]) for r in sf.published(spark, "board_test", root).collect()}

    _write(spark, src, "a", [_rows(day(3), "tt1", "7.0", "10", at), _rows(day(3), "tt1", "7.0", "10", at), _rows(day(1), "tt2", "5.0", "4", at)])
    _write(spark, src, "b", [_rows(day(2), "tt1", "1.0", "9", at), _rows(day(4), "tt2", "\\N", "9", at)])  # an older row and one without a rating
    assert run() == {"Drama": (2, 14, 90.0, day(3)), "War": (1, 10, 70.0, day(3))}
    _write(spark, src, "c", [_rows(day(5), "tt1", "8.0", "20", at), _rows(day(5), "tt9", "8.0", "20", at)])
    _write(spark, src, "d", [_rows(day(6), "tt1", "8.5", "30", at), _rows(day(2), "tt3", "6.0", "1", at)])
    want = {"Drama": (2, 34, 275.0, day(6)), "War": (1, 30, 255.0, day(6)), "News": (1, 1, 6.0, day(2))}
    assert run() == want and run() == want


def test_daily_summary_of_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(str(tmp_path / "ratings_daily.parquet"))
    assert sf.feed_daily_summary(spark, str(tmp_path)).count() == 0
