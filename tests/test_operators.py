"""Generic operators and sources on small rows built here, odd ones included."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titlemart.functions.parse import parse_double, parse_int
from titlemart.functions.text import split_list, word_tokens
from titlemart.operators import relational as R
from titlemart.plans.clean import clean
from titlemart.sources import dumps, sinks


def _tsv(folder, name, lines, gz=False):
    path = os.path.join(folder, name + (".tsv.gz" if gz else ".tsv"))
    data = ("\n".join(lines) + "\n").encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)
    return path


RATINGS_LINES = [
    "tconst\taverageRating\tnumVotes",
    "tt01\t7.5\t100",
    "tt02\t\\N\t5",
    "tt03\t7,5\t1,204",
    'tt04\t"8.0"\t9999999999',
    "tt05\t9",
]


@pytest.mark.parametrize("gz", [False, True])
def test_tsv_dump_reads_text_and_cleans(spark, gz):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = _tsv(folder, "title.ratings", RATINGS_LINES, gz)
    raw = dumps.read_dump_tsv(spark, path, "title_ratings")
    assert raw.columns == ["tconst", "averageRating", "numVotes"]
    got = [tuple(r) for r in clean("title_ratings", raw).orderBy("tconst").collect()]
    assert got == [("tt01", 7.5, 100), ("tt02", None, 5), ("tt03", None, None), ("tt04", None, None),
                   ("tt05", 9.0, None)]


def test_typed_tsv_scan_nulls_unparseable_numbers(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = _tsv(folder, "r", RATINGS_LINES)
    schema = T.StructType([T.StructField("tconst", T.StringType()), T.StructField("averageRating", T.DoubleType()),
                           T.StructField("numVotes", T.IntegerType())])
    rows = {r.tconst: r for r in dumps.read_tsv(spark, path, schema).collect()}
    assert rows["tt01"].numVotes == 100 and rows["tt03"].averageRating is None and rows["tt05"].numVotes is None


def test_untyped_tsv_keeps_marker_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = _tsv(folder, "r", RATINGS_LINES)
    rows = {r.tconst: r for r in dumps.read_tsv_raw(spark, path).collect()}
    assert rows["tt02"].averageRating == "\\N"
    assert rows["tt04"].averageRating == '"8.0"'


def test_unknown_dataset_raises_before_reading(spark):
    with pytest.raises(ValueError):
        dumps.read_dump(spark, "/nonexistent", "title_unknown")


def test_parquet_write_replaces_and_publish(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    path = os.path.join(folder, "t")
    sinks.write_parquet(spark.range(10), path, files=3)
    sinks.write_parquet(spark.range(4), path, files=1)
    assert sinks.read_parquet(spark, path).count() == 4
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1
    sinks.publish(spark.range(3), "published_test", path=os.path.join(folder, "pub"))
    sinks.publish(spark.range(5), "published_test", path=os.path.join(folder, "pub"))
    assert spark.table("published_test").count() == 5
    sinks.publish_files(spark, "published_files_test", path)
    assert spark.table("published_files_test").count() == 4


def test_run_sql_over_named_frames(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2), ("x", 3)], "k string, v int")
    out = sinks.run_sql(spark, "WITH t AS (SELECT * FROM a) SELECT k, SUM(v) AS s FROM t GROUP BY 1", a=a)
    assert sorted(map(tuple, out.collect())) == [("x", 4), ("y", 2)]


def test_row_operators(spark):
    df = spark.createDataFrame([("a1", "movie", "act or"), ("a2", "Movie", "Actor"), ("a3", None, "actress "),
                                ("\\N", "tvSeries", "\\N")], "k string, t string, c string")
    assert R.rename(df, {"t": "type"}).columns == ["k", "type", "c"]
    assert R.project(df, ["c", "k"]).columns == ["c", "k"]
    assert [r.k for r in R.keep_values(df, "t", ["movie", "tvSeries"]).collect()] == ["a1", "\\N"]
    assert [r.k for r in R.keep_like(df, "c", "act%").collect()] == ["a1", "a3"]
    assert [r.t for r in R.recode(df, "t", {"movie": "Movie"}).collect()] == ["Movie", "Movie", None, "tvSeries"]
    nulled = R.nullify(df.withColumn("n", F.lit(5)))
    assert nulled.collect()[3] == (None, "tvSeries", None, 5)
    assert R.nullify(R.nullify(df)).collect() == R.nullify(df).collect()
    linked = R.with_link(R.nullify(df), "k", "https://example.test/", "link").collect()
    assert [r.link for r in linked] == ["https://example.test/a1", "https://example.test/a2",
                                        "https://example.test/a3", None]


def test_label_and_lists(spark):
    df = spark.createDataFrame([(1970, "Drama,Drama"), (None, "a,"), (7, None), (8, "")], "y int, g string")
    assert [r.l for r in R.with_label(df, "y", "The year is ", "l").collect()] == \
        ["The year is 1970", None, "The year is 7", "The year is 8"]
    assert [r.s for r in df.select(split_list("g").alias("s")).collect()] == \
        [["Drama", "Drama"], ["a", ""], None, [""]]
    assert [r.t for r in R.explode_list(df, "g", "t").collect()] == ["Drama", "Drama", "a", "", ""]
    assert [r.s for r in spark.createDataFrame([("a.b",)], "g string").select(split_list("g", ".").alias("s"))
            .collect()] == [["a", "b"]]


def test_joins_and_counts(spark):
    left = spark.createDataFrame([("t1", "A,B"), ("t1", "C"), ("t2", None), (None, "A")], "k string, g string")
    right = spark.createDataFrame([("t1", 1), ("t1", 2), (None, 3)], "k string, v int")
    assert R.join_on(left, right, "k").count() == 4
    attached = R.attach_tokens(left, "k", "g", "tok")
    # t1 has two rows and three tokens between them: each row meets all three.
    assert attached.where("k = 't1'").count() == 6 and attached.where("k IS NULL").count() == 0
    assert sorted(map(tuple, R.count_by(left, ["k"], "n").collect()), key=repr) == \
        sorted([("t1", 2), ("t2", 1), (None, 1)], key=repr)
    assert R.count_rows(left, "n").collect()[0].n == 4
    assert R.count_rows(left.where("k = 'none'"), "n").collect()[0].n == 0
    assert [r.k for r in R.preview(left, 2, [F.col("k").asc_nulls_last()]).collect()] == ["t1", "t1"]


def test_parsers_and_tokens(spark):
    df = spark.createDataFrame([("12",), ("+5",), (" 7",), ("1e3",), ("2147483648",), ("8.",), ("\\N",), (None,)],
                               "s string")
    assert [tuple(r) for r in df.select(parse_int("s"), parse_double("s")).collect()] == [
        (12, 12.0), (5, 5.0), (None, None), (None, 1000.0), (None, 2147483648.0), (None, 8.0), (None, None),
        (None, None)]
    t = spark.createDataFrame([("Ébène, l'Été 2: ПРИВЕТ 世界",)], "s string")
    assert t.select(word_tokens("s")).first()[0] == ["ébène", "l", "été", "2", "привет", "世界"]


def test_costars_with_split_casts_match_sql(spark, data_root):
    from compare import assert_same, duck
    from titlemart.plans import people
    base = f"{data_root}/sf0.01"
    got = people.costars(people.distinct_acting_credits(spark, base), split_above=3)
    assert_same(got, duck(base), people.COSTAR_PAIRS_SQL)


def test_next_in_order_across_slices(spark):
    from titlemart.operators.sequence import with_next
    # One large group spread over several range slices, a small one, and a
    # NULL order value (ordered first).
    rows = [("big", i, f"e{i:03d}") for i in range(60)] + [("small", 2, "s2"), ("small", 1, "s1"),
                                                              ("small", None, "s0")]
    df = spark.createDataFrame(rows, "g string, n int, k string")
    got = {r.k: r.nxt for r in with_next(df, "g", ["n", "k"], "k", "nxt", slices=5).collect()}
    want = {f"e{i:03d}": (f"e{i + 1:03d}" if i < 59 else None) for i in range(60)}
    want.update({"s0": "s1", "s1": "s2", "s2": None})
    assert got == want


def test_repointing_refuses_managed_tables(spark):
    folder = tempfile.mkdtemp(prefix="managed-")
    spark.range(3).write.mode("overwrite").saveAsTable("managed_guard_test")
    try:
        sinks.write_parquet(spark.range(2), os.path.join(folder, "v1"))
        with pytest.raises(ValueError):
            sinks.publish_files(spark, "managed_guard_test", os.path.join(folder, "v1"))
        assert spark.table("managed_guard_test").count() == 3
    finally:
        spark.sql("DROP TABLE IF EXISTS managed_guard_test")


def test_genre_counts_include_rows_without_genres(spark):
    from titlemart.plans.marts import genre_counts
    facts = spark.createDataFrame([("t1", "Drama"), ("t1", None), ("t2", "Drama,War")], "tconst string, genres string")
    assert {tuple(r) for r in genre_counts(facts).collect()} == {("Drama", 3), ("War", 1)}
