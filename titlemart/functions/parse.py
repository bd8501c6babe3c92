"""Parsing rules for the catalogue dumps.

The dumps keep every field as text. ``\\N`` (backslash, N) marks a missing
value, and numbers may be junk (``90 min``, ``7,5``, ``1,204``). These
helpers turn such text into typed columns with fixed, engine-independent
rules, so results do not depend on ANSI mode or on how lenient a cast is.
All of them are built-in Column expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dumps' missing-value marker: the two characters backslash and N.
MISSING_MARKER = "\\N"

# An integer field: optional sign, then ASCII digits, nothing else.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A decimal number such as 7.5, 8, .5 or 1e1: no spaces, commas or suffixes.
DOUBLE_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A title key (tt + digits) and a person key (nm + digits).
TITLE_KEY_PATTERN = r"\Att[0-9]+\z"
PERSON_KEY_PATTERN = r"\Anm[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_marker(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """NULL when the text equals the marker exactly; other text unchanged."""
    return F.nullif(_col(c), F.lit(marker))


def parse_int(c: Column | str) -> Column:
    """32-bit integer from text, or NULL for the marker, junk or overflow."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Double from a plain decimal number, or NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def is_bad_int(c: Column | str) -> Column:
    """True when the field is present, not the marker, and not a valid INT."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(MISSING_MARKER)) & parse_int(c).isNull()


def is_bad_double(c: Column | str) -> Column:
    """True when the field is present, not the marker, and not a valid DOUBLE."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(MISSING_MARKER)) & parse_double(c).isNull()


def is_title_key(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(TITLE_KEY_PATTERN), F.lit(False))


def is_person_key(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(PERSON_KEY_PATTERN), F.lit(False))
