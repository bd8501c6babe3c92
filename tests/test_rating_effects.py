"""Effects of people on ratings against a dense least-squares solution."""

import numpy as np
import pytest

from titlemart.operators.graph import member_effects


def solved(members, values, penalty):
    """The base value and each item's effect, from the normal equations."""
    members = {(i, g) for i, g in members if g in values}
    items, groups = sorted({i for i, _ in members}), sorted(values)
    at, row = {i: k + 1 for k, i in enumerate(items)}, {g: k for k, g in enumerate(groups)}
    a = np.zeros((len(groups), len(items) + 1))
    a[:, 0] = 1
    for i, g in members:
        a[row[g], at[i]] = 1
    ridge = np.diag([0.0] + [penalty] * len(items))
    x = np.linalg.solve(a.T @ a + ridge, a.T @ np.array([values[g] for g in groups]))
    return {i: (int(a[:, k].sum()), x[0], x[k]) for i, k in at.items()}


# One person is in every title, one title has no team, one pair is repeated, and one title has no rating.
MEMBERS = [("host", f"t{k}") for k in range(9)] + [("a", "t0"), ("a", "t1"), ("b", "t1"), ("b", "t1"), ("c", "t8"), ("d", "unrated")]
VALUES = {f"t{k}": float(k % 4 + 3) for k in range(9)} | {"alone": 9.5}


@pytest.mark.parametrize("split_above", [1_000, 2])
def test_effects_of_small_teams(spark, split_above):
    members = spark.createDataFrame(MEMBERS, "person string, title string")
    values = spark.createDataFrame([*VALUES.items(), ("unrated", None)], "title string, rating double")
    got = {r[0]: tuple(r)[1:] for r in member_effects(members, values, "person", "title", "rating", 2.0, split_above=split_above).collect()}
    want = solved(MEMBERS, VALUES, 2.0)
    assert got.keys() == want.keys()
    for person, row in want.items():
        assert got[person] == pytest.approx(row, abs=1e-4)


def test_no_members_or_equal_values(spark):
    none = spark.createDataFrame([], "person string, title string")
    no_values = spark.createDataFrame([], "title string, rating double")
    one = spark.createDataFrame([("a", "t")], none.schema)
    value = spark.createDataFrame([("t", 7.0)], no_values.schema)
    for members, values in ((none, no_values), (none, value), (one, no_values)):
        assert member_effects(members, values, "person", "title", "rating").collect() == []
    assert [tuple(r) for r in member_effects(one, value, "person", "title", "rating").collect()] == [("a", 1, 7.0, 0.0)]
