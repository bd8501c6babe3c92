"""Title matching and suggestions against plain versions that compare everything, and nested title documents."""

import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F
from titlemart.plans import documents
from titlemart.plans.clean import load_clean


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_title_documents_keep_lists_in_order(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    load = lambda name: load_clean(spark, base, name).distinct().collect()
    names = {r["nconst"]: r["primary_name"] for r in load("name_basics")}
    crew = {r["tconst"]: r for r in load("title_crew")}
    cast, akas, rated = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in load("title_principals"):
        if r["ordering"] is not None:
            cast[r["tconst"]].add((r["ordering"], r["nconst"], r["characters"]))
    for r in load("title_akas"):
        if r["title"] is not None:
            akas[r["tconst"]].add((r["region"], r["title"]))
    for r in load("title_ratings"):
        if None not in tuple(r):
            rated[r["tconst"]].append((r["number_of_votes"], r["average_rating"]))
    people = lambda text: [(k, names.get(k)) for k in text.split(",")] if text is not None else []
    want = []
    for t in load("title_basics"):
        if (key := t["tconst"]) is not None:
            votes, rating = max(rated[key], default=(None, None))
            c = crew.get(key)
            want.append(repr((key, t["title_type"], t["primary_title"], t["start_year"], t["genres"].split(",") if t["genres"] is not None else [], rating, votes,
                              people(c and c["directors"]), people(c and c["writers"]), [(o, n, names.get(n), ch) for o, n, ch in sorted(cast[key], key=lambda x: x[:2])],
                              sorted(akas[key], key=lambda a: (a[0] is not None, (a[0] or "").encode(), a[1].encode())))))
    plain = lambda v: [tuple(x) if isinstance(x, tuple) else x for x in v] if isinstance(v, list) else v
    got = [repr(tuple(plain(v) for v in r)) for r in documents.title_documents(spark, base, str(tmp_path)).collect()]
    assert sorted(got) == sorted(want)
