"""Joining rows with hot keys to a table that has one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_key(rows: DataFrame, keyed: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``rows`` joined to ``keyed``, which has at most one row per ``key``.

    ``keyed`` usually ends in an aggregate on the key. Spark then joins on
    that aggregate's partitions, and adaptive execution cannot split a hot
    key, because the partitions also serve the aggregate. Joining on the key
    and its hash makes Spark deal out both sides anew, so a hot key's rows
    are split over several tasks.
    """
    tag = f"_{key}_hash"
    return (rows.withColumn(tag, F.hash(key)).join(keyed.withColumn(tag, F.hash(key)), [key, tag], how)
            .drop(tag))
