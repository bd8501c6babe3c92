"""List and text functions: comma lists, word tokens and a normal form."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Word tokens: maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Text list to array, split at every ``sep``.

    No trimming and no de-duplication; empty tokens, a trailing one included,
    are kept. NULL gives NULL. ``sep`` is literal text, not a pattern.
    """
    return F.split(_col(c), re.escape(sep), -1)


def word_tokens(c: Column | str) -> Column:
    """Array of lower-cased word tokens of a text (NULL for NULL)."""
    c = _col(c)
    return F.transform(F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0), lambda t: F.lower(t))


def _normal_form(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@pandas_udf(T.StringType())
def _normal_form_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_normal_form, na_action="ignore")


def normal_form(c: Column | str) -> Column:
    """Text for fuzzy grouping: NFKC, lower case, white space runs made one
    space, ends trimmed. Spark has no built-in NFKC, so this one step runs as
    an Arrow-batched pandas UDF.
    """
    return _normal_form_udf(_col(c))
