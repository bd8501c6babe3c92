"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from titlemart.sources.sinks import run_dir, shared_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the session's
    ``spark.checkpoint.dir`` and read it back: later jobs start from the
    files, also after executors are lost."""
    path = run_dir(df.sparkSession, label) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage by a reliable checkpoint; unlike ``stored`` it keeps
    the partitions as they are."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
