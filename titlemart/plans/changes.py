"""What changed between two dumps of the same table.

A key's version is the set of its distinct lines, so repeats and the order of
lines do not matter. Lines and values are compared by grouping equal ones of both
dumps, which never gathers the lines of one key in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARLIER, LATER = 1, 2


def dump_changes(earlier: DataFrame, later: DataFrame, key: str = "tconst") -> DataFrame:
    """(key, change, changed_columns) for each non-NULL key whose lines differ
    between two dumps with the same columns. ``change`` is ``added``, ``removed`` or
    ``changed``; for changed keys, ``changed_columns`` names the columns whose sets of values differ.
    """
    columns = later.columns
    both = earlier.select(*columns, F.lit(EARLIER).alias("_in")).unionByName(later.select(*columns, F.lit(LATER).alias("_in")))
    lines = both.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.bit_or("_in").alias("_in"))
    keys = (lines.groupBy(key).agg(F.bit_or("_in").alias("_key_in"), F.bool_or(F.col("_in") != EARLIER | LATER).alias("_differs"))
            .where("_differs"))
    # The values of keys that both dumps have, one row for each; NULL is a value too.
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns))))
    changed = lines.join(keys.where(F.col("_key_in") == EARLIER | LATER).select(key), key).select(key, "_in", values.alias("_v"))
    names = F.transform(F.array_sort(F.collect_set("column")), lambda i: F.get(F.array(*map(F.lit, columns)), i))
    differing = (changed.groupBy(key, "_v.column", "_v.value").agg(F.bit_or("_in").alias("_in")).where(F.col("_in") != EARLIER | LATER)
                 .groupBy(key).agg(F.array_join(names, ",").alias("changed_columns")))
    change = F.when(F.col("_key_in") == LATER, "added").when(F.col("_key_in") == EARLIER, "removed").otherwise("changed")
    return keys.select(key, change.alias("change")).join(differing, key, "left").withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.coalesce("changed_columns", F.lit(""))))
