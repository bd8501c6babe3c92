"""Duplicate-candidate jobs against a plain-Python grouping of the same rows."""

import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from titlemart.plans import people, titles


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


def _expected(rows, key_fields, id_field):
    groups = defaultdict(set)
    for r in rows:
        groups[tuple(r[k] for k in key_fields)].add(r[id_field])
    out = set()
    for key, ids in groups.items():
        if len(ids) >= 2:
            for i in ids:
                out.add((*key, i, len(ids)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_duplicates(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    from titlemart.plans.clean import load_clean
    src = load_clean(spark, base, "name_basics").toPandas()
    src = src[src.nconst.notna() & src.primary_name.notna() & src.birth_year.notna()]
    rows = [{"norm_name": _norm(r.primary_name), "birth_year": int(r.birth_year), "nconst": r.nconst}
            for r in src.itertuples()]
    want = _expected(rows, ["norm_name", "birth_year"], "nconst")
    got = {tuple(r) for r in people.name_duplicate_candidates(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_duplicates(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    from titlemart.plans.clean import load_clean
    src = load_clean(spark, base, "title_basics").toPandas()
    src = src[src.tconst.notna() & src.primary_title.notna() & src.start_year.notna()]
    rows = [{"norm_title": _norm(r.primary_title), "title_type": r.title_type, "start_year": int(r.start_year),
             "tconst": r.tconst} for r in src.itertuples()]
    want = _expected(rows, ["norm_title", "title_type", "start_year"], "tconst")
    got = {tuple(r) for r in titles.duplicate_title_candidates(spark, base).collect()}
    assert got == want


def test_normal_form_folds_width_case_and_space(spark):
    # Made-up names: full-width letters, mixed case, runs of spaces and tabs.
    df = spark.createDataFrame(pd.DataFrame({"t": ["ＡＢＣ  de", " Abc\tDE ", "Ábc de", None]}))
    from titlemart.functions.text import normal_form
    got = [r[0] for r in df.select(normal_form("t")).collect()]
    assert got == ["abc de", "abc de", "ábc de", None]
