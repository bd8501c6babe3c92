"""Generic DataFrame operators, none tied to film data.

Each is a lazy function from DataFrames to a DataFrame built from built-in
expressions, so Catalyst can push filters and prune columns through them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titlemart.functions.parse import MISSING_MARKER
from titlemart.functions.text import split_list


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping their order."""
    return df.withColumnsRenamed(dict(mapping))


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep and order columns."""
    return df.select(*columns)


def keep_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose column is one of ``values`` (case-sensitive; NULL dropped)."""
    return df.where(F.col(column).isin(list(values)))


def keep_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose column matches a SQL LIKE pattern (case-sensitive; NULL dropped)."""
    return df.where(F.col(column).like(pattern))


def recode_expr(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace listed values, pass others through."""
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def recode(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace listed values of one column in place; other values pass through."""
    return df.withColumn(column, recode_expr(F.col(column), mapping))


def nullify(df: DataFrame, sentinel: str = MISSING_MARKER) -> DataFrame:
    """NULL every text cell that equals ``sentinel``; substrings and
    non-text columns are untouched, so it never casts a number to compare.
    """
    return df.select(*[
        F.nullif(F.col(f.name), F.lit(sentinel)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def with_link(df: DataFrame, key: str, prefix: str, out: str) -> DataFrame:
    """Append ``prefix`` + key as a new column (NULL key gives NULL)."""
    return df.withColumn(out, F.concat(F.lit(prefix), F.col(key)))


def with_label(df: DataFrame, column: str, prefix: str, out: str) -> DataFrame:
    """Append ``prefix`` + the column as text (NULL gives NULL)."""
    return df.withColumn(out, F.concat(F.lit(prefix), F.col(column).cast("string")))


def explode_list(df: DataFrame, column: str, out: str, sep: str = ",") -> DataFrame:
    """One row per list token, other columns repeated; a NULL list gives no row."""
    return df.withColumn(out, F.explode(split_list(column, sep)))


def join_on(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join; unmatched rows and NULL keys drop, repeated keys multiply.
    No hint: the optimizer and adaptive execution pick broadcast or sort-merge
    from measured sizes.
    """
    return left.join(right, key, "inner")


def attach_tokens(df: DataFrame, key: str, column: str, out: str, sep: str = ",") -> DataFrame:
    """Join a table to its own (key, token) pairs: each row gets one copy per
    token of every row with the same key. Equals ``explode_list`` when keys
    are unique and non-NULL.

    Computed without materialising the self-join: rows and tokens are first
    reduced per key, so a key held by many rows never lands in one task.
    """
    tokens = (df.select(key, F.explode(split_list(column, sep)).alias(out))
              .groupBy(key, out).agg(F.count(F.lit(1)).alias("_copies")))
    return (df.join(tokens, key, "inner")
              .withColumn("_copies", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
              .drop("_copies"))


def count_by(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per group (not distinct values); partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_rows(df: DataFrame, out: str = "count") -> DataFrame:
    """One row with the number of rows of the table."""
    return df.agg(F.count(F.lit(1)).alias(out))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered when ``order_by`` is given (a top-n sort,
    not a global one).
    """
    return df.limit(n) if order_by is None else df.orderBy(*order_by).limit(n)
