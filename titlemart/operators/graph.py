"""Iterative graph operators as Spark jobs.

Vertices and edges are DataFrames; each round is a join plus an aggregate,
and the state is checkpointed (reliably, to the session's checkpoint folder)
every round, so plans stay short and a lost executor costs one round.

Membership graphs (people in titles) are handled in bipartite form: two
people are linked when they share a group. Components and shortest hop
counts follow from the bipartite graph directly, which has one edge per
membership instead of one per pair of members, so a person in a large share
of all titles does not multiply the work.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemart.operators.lookup import join_by_key
from titlemart.operators.pairs import member_pairs
from titlemart.sources.sinks import shared_dir

# Edges of one item or group that lie in a single partition at most.
SPLIT_ABOVE = 1_000


def _checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.
    It is persisted first so the write reuses the rows just computed
    instead of running the plan a second time.
    """
    shared_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def _laid_out(edges: DataFrame, key: str, parts: int, *more: str) -> DataFrame:
    """``edges`` hash-partitioned and sorted on the keys and cached, so joins
    on them against a frame partitioned the same way move nothing from it.
    """
    return edges.repartition(parts, key, *more).sortWithinPartitions(key, *more).persist()


def _split(edges: DataFrame, key: str, other: str, name: str, split_above: int) -> DataFrame:
    """``edges`` with ``<name>_slices``, the number of slices that a key's edges
    are dealt into (1 up to ``split_above`` edges), and ``<name>_slice``, the
    slice of this edge.
    """
    slices = F.ceil(F.count(F.lit(1)) / F.lit(split_above)).cast("int").alias(f"{name}_slices")
    hot = edges.groupBy(key).agg(slices).where(F.col(f"{name}_slices") > 1)
    return (join_by_key(edges, hot, key).withColumn(f"{name}_slices", F.coalesce(f"{name}_slices", F.lit(1)))
            .withColumn(f"{name}_slice", F.pmod(F.xxhash64(other), F.col(f"{name}_slices")).cast("int")))


def _per_slice(rows: DataFrame, key: str, name: str, parts: int) -> DataFrame:
    """One-row-per-key ``rows`` repeated for each slice of the key's edges and laid out like them."""
    return (rows.withColumn(f"{name}_slice", F.explode(F.sequence(F.lit(0), F.col(f"{name}_slices") - 1)))
            .drop(f"{name}_slices").repartition(parts, key, f"{name}_slice"))


def _membership_edges(members: DataFrame, item: str, group: str, parts: int, split_above: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The distinct edges, and the same laid out and cached by slices of items and by slices of groups."""
    edges = _split(members.select(item, group).distinct(), item, group, "_item", split_above)
    edges = _checkpoint(_split(edges, group, item, "_group", split_above))
    by_item = _laid_out(edges.drop("_item_slices", "_group_slice"), item, parts, "_item_slice")
    by_group = _laid_out(edges.drop("_group_slices", "_item_slice"), group, parts, "_group_slice")
    return edges, by_item, by_group


def membership_components(members: DataFrame, item: str, group: str, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """(item, component): items linked through shared groups get the smallest
    item key of their connected set. ``members`` holds distinct (item, group)
    pairs with non-NULL keys.

    Min-label propagation over the bipartite graph: each round a group takes
    the least label of its items and each item the least label of its groups.
    The membership edges are laid out twice (by item and by group) and
    cached, so a round shuffles only labels, never the edges. The edges of an
    item or group with more than ``split_above`` lie in several partitions.
    """
    spark = members.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges, by_item, by_group = _membership_edges(members, item, group, parts, split_above)
    labels = _checkpoint(edges.select(item, "_item_slices").distinct().withColumn("label", F.col(item)))
    try:
        while True:
            group_labels = (by_item.join(_per_slice(labels, item, "_item", parts), [item, "_item_slice"])
                            .groupBy(group, "_group_slices").agg(F.min("label").alias("label")))
            offered = (by_group.join(_per_slice(group_labels, group, "_group", parts), [group, "_group_slice"])
                       .groupBy(item).agg(F.min("label").alias("offer")))
            updated = (labels.join(offered, item, "left")
                       .select(item, "_item_slices", F.least("label", F.coalesce("offer", "label")).alias("label"),
                               (F.col("offer") < F.col("label")).alias("_changed")))
            updated = _checkpoint(updated)
            changed = updated.where(F.col("_changed")).limit(1).count()
            labels = updated.drop("_changed")
            if changed == 0:
                return labels.select(item, F.col("label").alias("component"))
    finally:
        by_item.unpersist()
        by_group.unpersist()


def membership_hops(members: DataFrame, item: str, group: str, source: str, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """(item, hops): breadth-first distance from ``source`` where one hop is
    two items sharing a group. Unreachable items give no row; an unknown
    source gives none at all. Edges are laid out by item and by group and
    cached, as for components; each round moves only the frontier.
    """
    spark = members.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges, by_item, by_group = _membership_edges(members, item, group, parts, split_above)
    frontier = _checkpoint(edges.where(F.col(item) == F.lit(source)).select(item, "_item_slices").distinct())
    reached = frontier.select(item, F.lit(0).alias("hops"))
    seen_groups = spark.createDataFrame([], edges.select(group).schema)
    try:
        for depth in count(1):
            groups = (by_item.join(_per_slice(frontier, item, "_item", parts), [item, "_item_slice"])
                      .select(group, "_group_slices").distinct()
                      .join(seen_groups, group, "left_anti"))
            groups = _checkpoint(groups)
            if groups.limit(1).count() == 0:
                return reached
            seen_groups = seen_groups.unionByName(groups.select(group))
            frontier = _checkpoint(by_group.join(_per_slice(groups, group, "_group", parts), [group, "_group_slice"])
                                   .select(item, "_item_slices").distinct()
                                   .join(reached.select(item), item, "left_anti"))
            if frontier.limit(1).count() == 0:
                return reached
            reached = reached.unionByName(frontier.select(item, F.lit(depth).alias("hops")))
            # The visited sets are unions of checkpointed pieces; fold them
            # into one checkpoint every few rounds to keep plans short.
            if depth % 4 == 0:
                seen_groups, reached = _checkpoint(seen_groups), _checkpoint(reached)
    finally:
        by_item.unpersist()
        by_group.unpersist()


def member_effects(members: DataFrame, values: DataFrame, item: str, group: str, value: str, penalty: float = 10.0,
                   tol: float = 1e-5, max_rounds: int = 1_000, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """(item, groups, base, effect): how much each item adds to the value of its
    groups, all other members taken into account (ridge regression).

    ``base`` m and the effects b minimise the sum over groups of
    (value - m - sum of b over the members)^2, plus ``penalty`` times the sum of b^2.
    ``values`` has one row per group, and groups without members count too;
    ``members`` holds (item, group) pairs. ``groups`` counts an item's groups with a value.

    Solved by conjugate gradients, scaled by each item's number of groups. The
    edges are laid out as for components, so a round moves one number per item and
    group, and an item in many groups is split over several tasks. No effect is off by
    more than ``tol``: the error is at most the length of the residual over ``penalty``.
    """
    spark = members.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n, mean = values.agg(F.count(value), F.avg(value)).first()
    rated = members.join(values.where(F.col(value).isNotNull()), group)
    edges, by_item, by_group = _membership_edges(rated, item, group, parts, split_above)
    # Per item: its groups, effect, residual and search direction.
    scaled = F.col("_residual") / (F.col("groups") + penalty)
    start = (rated.select(item, group, value).distinct().groupBy(item)
             .agg(F.count(F.lit(1)).alias("groups"), F.sum(F.col(value) - F.lit(mean)).alias("_residual")))
    state = _checkpoint(start.join(edges.select(item, "_item_slices").distinct(), item)
                        .withColumns({"effect": F.lit(0.0), "_step": scaled}))
    sizes = F.sum(F.col("_residual") * scaled), F.sum(F.col("_residual") ** 2)
    try:
        slope, square = state.agg(*sizes).first()
        for _ in range(max_rounds):
            if not square or square ** 0.5 <= tol * penalty:
                break
            per_group = (by_item.join(_per_slice(state.select(item, "_item_slices", "_step"), item, "_item", parts), [item, "_item_slice"])
                         .groupBy(group, "_group_slices").agg(F.sum("_step").alias("_sum")))
            per_item = (by_group.join(_per_slice(per_group, group, "_group", parts), [group, "_group_slice"])
                        .groupBy(item).agg(F.sum("_sum").alias("_back")))
            state = _checkpoint(state.join(per_item, item))
            total, bend = state.agg(F.sum(F.col("groups") * F.col("_step")),
                                    F.sum(F.col("_step") * (F.col("_back") + penalty * F.col("_step")))).first()
            length = slope / (bend - total * total / n)
            # The base value follows the effects, which takes the mean out of every group's sum.
            change = F.col("_back") - F.lit(total / n) * F.col("groups") + penalty * F.col("_step")
            state = (state.withColumns({"effect": F.col("effect") + length * F.col("_step"), "_residual": F.col("_residual") - length * change})
                     .drop("_back"))
            before = slope
            slope, square = state.agg(*sizes).first()
            state = state.withColumn("_step", scaled + F.lit(slope / before) * F.col("_step"))
        else:
            raise RuntimeError(f"effects are still off by more than {tol} after {max_rounds} rounds")
        shared = state.agg(F.sum(F.col("groups") * F.col("effect"))).first()[0]
        base = None if mean is None else mean - (shared or 0.0) / n
        return state.select(item, "groups", F.lit(base).cast("double").alias("base"), "effect")
    finally:
        by_item.unpersist()
        by_group.unpersist()


def co_member_edges(members: DataFrame, item: str, group: str) -> DataFrame:
    """Distinct unordered pairs (a < b) of items sharing at least one group.
    The work is the sum over groups of members squared, with very large
    groups split over many tasks; each pair is its own key, so an item in
    many groups spreads over many tasks.
    """
    m = members.select(item, group).distinct()
    return member_pairs(m, group, item).select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()


def _damped_steps(damping: float, n: int) -> list[float]:
    """Lengths of ``n`` rounds that together shrink every part of the error (Chebyshev
    points of 1 - damping to 1 + damping), long and short ones in turn."""
    lengths = [1 / (1 + damping * math.cos(math.pi * (2 * i + 1) / (2 * n))) for i in range(n)]
    return [lengths[i // 2] if i % 2 == 0 else lengths[n - 1 - i // 2] for i in range(n)]


def pagerank(vertices: DataFrame, pairs: DataFrame, key: str, damping: float = 0.85, tol: float = 1e-4,
             max_rounds: int = 400, block: int = 16) -> DataFrame:
    """(key, rank) by damped iteration on an undirected graph given as
    distinct pairs; the rank of vertices without edges is spread evenly.
    Ranks sum to 1.

    Vertices without edges receive no inflow, so they all hold the same rank,
    known beforehand. The others need rank = that + damping * inflow. Each round
    goes towards this by a length of its own: on an undirected graph, a ``block`` of
    16 rounds then does what 50 plain ones do. A block is one job, then checkpointed;
    one plain round after it measures the largest relative change, and iteration stops
    below ``tol`` (remaining error about ``tol * damping / (1 - damping)``).
    """
    spark = vertices.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Pairs are found once; all that follows reads them back.
    pairs = _checkpoint(pairs.select("src", "dst"))
    directed = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    degree = directed.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = _checkpoint(vertices.select(F.col(key).alias("src")).distinct().join(degree, "src", "left"))
    n, linked, total_degree = nodes.agg(F.count(F.lit(1)), F.count("deg"), F.sum("deg")).first()
    if n == 0:
        return spark.createDataFrame([], vertices.select(key).schema.add("rank", "double"))
    lone = (1.0 - damping) / (n - damping * (n - linked))
    if not linked:
        return nodes.select(F.col("src").alias(key), F.lit(lone).alias("rank"))
    # Edges are hash-partitioned and sorted by source once and cached, so each
    # round's join moves only the rank vector, never the edges. An edge from each
    # vertex to itself carries its own rank over. A lost cached block is rebuilt
    # from the checkpoints by one shuffle.
    ends = directed.unionByName(nodes.where("deg IS NOT NULL").select("src", F.col("src").alias("dst")))
    out = _laid_out(ends, "src", parts)
    # Ranks of vertices with edges only, keyed by ``src`` and partitioned like
    # the edges. Each round aggregates inflow by destination under the name
    # ``src``, so the next round's join meets the cached edges on the same
    # partitioning: one shuffle per round, of partial sums only. The start is
    # one round on from shares in proportion to degree.
    all_linked = lone * linked / (1.0 - damping)
    ranks = nodes.where("deg IS NOT NULL").withColumn("rank", F.lit(lone) + F.lit(damping * all_linked / total_degree) * F.col("deg"))

    def step(r: DataFrame, length: float) -> DataFrame:
        share = (F.when(F.col("src") == F.col("dst"), F.lit(1.0 - length) * F.col("rank"))
                 .otherwise(F.lit(length * damping) * F.col("rank") / F.col("deg")))
        # A vertex's own edge also brings its degree along.
        own = F.when(F.col("src") == F.col("dst"), F.col("deg"))
        return (out.join(r, "src").select(F.col("dst").alias("src"), share.alias("share"), own.alias("deg"))
                .groupBy("src").agg(F.max("deg").alias("deg"), (F.lit(length * lone) + F.sum("share")).alias("rank")))

    try:
        for _ in range(0, max_rounds, block + 1):
            ranks = ranks.repartition(parts, "src")
            for length in _damped_steps(damping, block):
                ranks = step(ranks, length)
            ranks = _checkpoint(ranks)
            after = _checkpoint(step(ranks.repartition(parts, "src"), 1.0))
            moved = (after.join(ranks.select("src", F.col("rank").alias("_old")), "src")
                     .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0])
            ranks = after
            if moved < tol:
                break
        else:
            raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    finally:
        out.unpersist()
    alone = nodes.where("deg IS NULL").select("src", F.lit(lone).alias("rank"))
    return ranks.select("src", "rank").unionByName(alone).withColumnRenamed("src", key)
