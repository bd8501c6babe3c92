"""Next-row-in-order within a group, without putting a group in one task.

A window ``lead`` over ``partitionBy(group)`` sends a whole group to one
task, which stalls when one group holds a large share of all rows (one long
series holds a sixth of all episodes). Here the rows are range-partitioned
on (group, order...) instead, so a large group is cut into balanced slices.
``lead`` runs inside each (slice, group) piece, and the last row of a piece
takes the first row of the same group's next non-empty slice, found from a
small per-piece summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlemart.sources.sinks import materialized


def with_next(df: DataFrame, group: str, order: Sequence[str], value: str, out: str,
              slices: int | None = None) -> DataFrame:
    """Append ``out``: ``value`` of the next row of the same ``group`` in
    ``order`` (ascending, NULLs first), NULL for the last row. ``order`` must
    make rows unique within a group. ``slices`` sets the range partitions
    (default: the session's shuffle partitions).
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    # Range bounds come from a sample and can differ when computed again, so
    # the slices are written once and both uses below read the same ones.
    sliced = materialized(df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
                          .withColumn("_slice", F.spark_partition_id()), "slices")
    piece = Window.partitionBy("_slice", group).orderBy(*[F.col(k).asc_nulls_first() for k in order])
    local = (sliced.withColumn(out, F.lead(value).over(piece))
             .withColumn("_last", F.lead(F.lit(True)).over(piece).isNull()))
    # First row of each (slice, group) piece, and for every piece the first
    # row of the next piece of the same group.
    firsts = (local.groupBy("_slice", group)
              .agg(F.min_by(F.col(value), F.struct(*[F.col(k) for k in order])).alias("_first")))
    following = Window.partitionBy(group).orderBy("_slice")
    carry = (firsts.withColumn("_carry", F.lead("_first").over(following))
             .select("_slice", group, "_carry"))
    return (local.join(carry, ["_slice", group], "left")
            .withColumn(out, F.when(F.col("_last"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_slice", "_carry", "_last"))
