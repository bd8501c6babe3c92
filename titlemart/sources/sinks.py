"""Parquet and catalog sinks, SQL over named DataFrames, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet directory, file or glob."""
    return spark.read.parquet(path)


def spread(df: DataFrame, n: int | None) -> DataFrame:
    """Round-robin the rows over ``n`` partitions before a write, to size the
    output files. ``None`` keeps the current partitioning and skips the shuffle.
    """
    return df if n is None else df.repartition(n)


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the Parquet data at ``path``. ``files`` bounds the file count
    (empty partitions may write none); ``1`` writes one file.
    """
    spread(df, files).write.mode("overwrite").parquet(path)


def publish(df: DataFrame, table: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Replace a catalog table. With ``path`` the table is external over
    those files, so a leftover folder from an earlier run never blocks it.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def forget_table(spark: SparkSession, table: str) -> None:
    """Remove a table's catalog entry if it is an external table (its files
    stay where they are). A managed table owns its files, which dropping
    would delete, so it is refused.
    """
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType.upper() != "EXTERNAL":
        raise ValueError(f"{table} is a managed table; refusing to replace it and delete its files")
    spark.sql(f"DROP TABLE {table}")


def publish_files(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Point a catalog table at Parquet files already written at ``path``
    without rewriting them. The catalog entry moves; no file is removed. An
    external table with the same columns moves in one catalog call, so readers
    find the old or the new files at any time.
    """
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType.upper() == "EXTERNAL":
        columns = lambda df: [(f.name, f.dataType) for f in df.schema]
        if columns(spark.table(table)) == columns(spark.read.format(fmt).load(path)):
            place = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
            spark.catalog.refreshTable(table)
            return
    forget_table(spark, table)
    spark.catalog.createTable(table, path=path, source=fmt)


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The folder of the newest table version under ``path``, which holds
    folders ``batch=<number>/try=<time>``: the last try of the highest batch, of
    those under ``before`` if given; None if there is none. Found from the files
    alone, without the catalog. A batch is only followed by another once its last
    try is complete.
    """
    try:
        files = spark.read.schema("batch long").parquet(path).inputFiles()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    versions = {(int(n), int(t)) for f in files for n, t in re.findall(r"/batch=(\d+)/try=(\d+)/", f)}
    versions = [v for v in versions if before is None or v[0] < before]
    return "{}/batch={}/try={}".format(path, *max(versions)) if versions else None


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL with each keyword DataFrame visible as a temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream progress:
    the session's ``spark.checkpoint.dir``. When it is unset on a local
    master (tests, a laptop), a fresh temporary folder is set; on a cluster
    an unset value is an error, as a machine-local folder would be lost.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="titlemart-")
    sc.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/titlemart/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def source_dir(spark: SparkSession, label: str, base_dir: str) -> str:
    """The folder under the shared folder that a job keeps for one source, the
    same in every run, so that a later run finds what an earlier one left.
    """
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/titlemart/{label}-of-{source}"


def materialized(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back, so
    that several passes over it compute it once.
    """
    path = f"{run_dir(df.sparkSession, label)}/rows"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
