"""Tables at fixed places: replaced as a whole, found again, and whole after a write that failed."""

import os

import pytest
from pyspark.sql import functions as F
from titlemart.sources import tables


def test_a_table_is_replaced_and_found_again(spark, tmp_path):
    dest = str(tmp_path)
    tables.write_table(spark.range(10), dest, "t")
    tables.write_table(tables.read_table(spark, dest, "t").where("id < 4"), dest, "t")  # reads what it replaces
    assert tables.read_table(spark, dest, "t").count() == 4 and tables.old_copies(spark, dest, "t") == 0
    assert tables.table_path(spark, dest, "unknown") is None and tables.old_copies(spark, dest, "unknown") == 0
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, dest, "unknown")


def test_a_failed_write_leaves_the_table_and_no_copy(spark, tmp_path):
    dest = str(tmp_path)
    tables.write_table(spark.range(3), dest, "t")
    with pytest.raises(Exception):
        tables.write_table(spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")), dest, "t")
    assert tables.read_table(spark, dest, "t").count() == 3 and tables.old_copies(spark, dest, "t") == 0


def test_copies_of_other_processes_are_counted_and_left_alone(spark, tmp_path):
    dest = str(tmp_path)
    spark.range(7).write.parquet(f"{dest}/t/version=1")
    os.makedirs(f"{dest}/t/version=2/_temporary")  # a write that was stopped
    assert tables.read_table(spark, dest, "t").count() == 7 and tables.old_copies(spark, dest, "t") == 1
    tables.write_table(spark.range(3), dest, "t")
    assert tables.read_table(spark, dest, "t").count() == 3 and tables.old_copies(spark, dest, "t") == 2
