"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

Each row is a leaf, named by a digest of its values. In each group, leaves stand
in order, and every 16 of them get a parent, named by the digest of their
digests, and so on up to one subroot; the subroots get a root in the same way.
The manifest stores every inner node once, as a record from its digest to those
of its children, so equal parts of a dataset share records.

A proof comes from the root downwards: a request for the leaf at some place
follows the digits of that place to the base of 16, looks up the record of each
digest, goes on with the child that the digit names and keeps the others.
Requests that share the first part of their way share its rows. The parts kept,
in reverse, are the proof: with it and the leaf alone, anyone can compute the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlemart.llm.stored import stored
from titlemart.operators.lookup import join_by_key

DIGIT = 4  # bits: 16 children
SEGMENTS = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values. Each enters as its length in bytes, a colon
    and the value, or ``-`` if it is NULL, so that no two rows look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counting from 0 in each ``tree``, and ``size``,
    the tree's number of rows. Rows are dealt out by ranges, so a tree of any
    size is numbered in many tasks. They are written before they are numbered,
    so that the ranges stay when a task is repeated."""
    parts = stored(rows.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id()), "manifest-order")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part that a tree reaches into.
    starts = parts.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "tree", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(tree).alias("size"))
    nth = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order))
    return (parts.withColumn("_nth", nth).join(starts, ["tree", "_part"])
            .select(*rows.columns, (F.col("_start") + F.col("_nth") - 1).alias("place"), "size"))


def is_top(depth: int) -> Column:
    """Whether a tree of ``size`` leaves has one node left, ``depth`` levels above its leaves."""
    return F.shiftright(F.col("size") - 1, DIGIT * depth) == 0


@dataclass
class Trees:
    """Trees over ordered nodes: their tops (tree, size, digest) and, from the
    lowest level up, the records (digest, children)."""

    tops: DataFrame
    records: list[DataFrame]


def build(nodes: DataFrame) -> Trees:
    """The trees over ``nodes`` (tree, place, size, digest)."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    level, tops, records = nodes, [nodes.where(is_top(0))], []
    while (largest - 1) >> DIGIT * len(records):
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        parents = (level.where(~is_top(len(records))).groupBy("tree", "size", F.shiftright("place", DIGIT).alias("place"))
                   .agg(children.alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        level = stored(parents, "manifest-level")
        records.append(level.select("digest", "children"))
        tops.append(level.where(is_top(len(records))))
    return Trees(reduce(DataFrame.unionByName, [t.select("tree", "size", "digest") for t in tops]), records)


def descend(tops: DataFrame, records: list[DataFrame], requests: DataFrame) -> DataFrame:
    """``requests`` (tree, place and further columns) with the ``digest`` of the
    leaf that each names, ``path`` and the further columns of ``tops`` (tree,
    size, digest, path). The path grows on the way down by the children not
    taken, those before and those after the one taken, at each level."""
    given = [c for c in tops.columns if c not in ("tree", "size", "digest", "path")]
    asking = [c for c in requests.columns if c not in ("tree", "place")]
    found = requests.join(tops.where(is_top(0)).drop("size"), "tree")
    at = None
    for depth in range(len(records), 0, -1):
        starts = (tops.where(is_top(depth) & ~is_top(depth - 1))
                  .select("tree", F.lit(0).cast("long").alias("place"), "digest", "path", *given))
        at = starts if at is None else at.unionByName(starts)
        asked = requests.withColumn("_child", F.shiftright("place", DIGIT * (depth - 1)))
        if depth > 1:  # one row for each node that lies above leaves asked for
            asked = asked.select("tree", "_child").distinct()
        digit = F.col("_child").bitwiseAND(2**DIGIT - 1).cast("int")
        others = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                          F.array_join(F.slice("children", digit + 2, F.lit(2**DIGIT)), "").alias("after"))
        at = (join_by_key(at, records[depth - 1].dropDuplicates(["digest"]), "digest", "inner")
              .join(asked.withColumn("place", F.shiftright("_child", DIGIT)), ["tree", "place"])
              .select("tree", F.col("_child").alias("place"), F.get("children", digit).alias("digest"),
                      F.concat("path", F.array(others)).alias("path"), *given, *(asking if depth == 1 else [])))
    return found if at is None else found.unionByName(at)


def prove(leaves: DataFrame, order: list[str]) -> DataFrame:
    """A manifest over ``leaves``, which hold a text ``tree`` (the group), a
    ``digest`` and further columns, and a proof for each of them.

    Returns ``leaves`` with ``subroot``, ``root`` and ``path``, the siblings from
    the root down as structs (before, after) of joined digests. Trees stand in byte order; within one,
    leaves stand by the columns ``order``, NULL first. A tree of one leaf is that leaf. No leaves give no rows.
    """
    placed = stored(in_order(leaves, order), "manifest-leaves")
    trees = build(placed)
    subroots = stored(in_order(trees.tops.select(F.lit("all").alias("tree"), F.col("tree").alias("_tree"),
                                                 F.col("size").alias("_size"), "digest"), ["_tree"]), "manifest-subroots")
    top = build(subroots)
    root = top.tops.select("tree", "size", "digest", F.col("digest").alias("root"), F.array().cast(SEGMENTS).alias("path"))
    reached = descend(root, top.records, subroots.select("tree", "place", "_tree", "_size"))
    tops = stored(reached.select(F.col("_tree").alias("tree"), F.col("_size").alias("size"), "digest",
                                 F.col("digest").alias("subroot"), "root", "path"), "manifest-tops")
    return descend(tops, trees.records, placed.drop("size", "digest")).select(*leaves.columns, "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(F.reverse(path), leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof, joined, from the leaf's level up."""
    return F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s["before"], s["after"])), "")
