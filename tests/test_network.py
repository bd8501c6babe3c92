"""Network jobs against plain-Python graph algorithms on the same credits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from titlemart.operators import graph


def test_edges_of_hot_people_and_titles_are_split(spark):
    rows = [("hub", f"t{i}") for i in range(300)] + [(f"p{i}", f"t{i}") for i in range(300)] + [(f"q{i}", "big") for i in range(200)]
    members = spark.createDataFrame(rows, "p string, t string")
    _, by_item, by_group = graph._membership_edges(members, "p", "t", 8, split_above=20)
    spread = lambda df, test: df.where(test).select(F.spark_partition_id()).distinct().count()
    assert spread(by_item, "p = 'hub'") > 3 and spread(by_group, "t = 'big'") > 3
    by_item.unpersist(), by_group.unpersist()
    found = dict(map(tuple, graph.membership_components(members, "p", "t", split_above=20).collect()))
    assert found == {p: "hub" if p[0] in "hp" else "q0" for p, _ in rows}
    hops = dict(map(tuple, graph.membership_hops(members, "p", "t", "p7", split_above=20).collect()))
    assert hops == {"p7": 0, "hub": 1} | {f"p{i}": 2 for i in range(300) if i != 7}


def test_pagerank_needs_few_rounds(spark):
    # A star, which plain rounds overshoot by turns, and a person alone.
    pairs = spark.createDataFrame([(0, i) for i in range(1, 21)], "src long, dst long")
    got = dict(map(tuple, graph.pagerank(spark.range(22), pairs, "id", max_rounds=34).collect()))
    lone = 0.15 / (22 - 0.85)
    hub = lone * (1 + 0.85 * 20) / (1 - 0.85 ** 2)
    assert got == pytest.approx({0: hub, 21: lone} | {i: lone + 0.85 * hub / 20 for i in range(1, 21)}, rel=1e-3)
