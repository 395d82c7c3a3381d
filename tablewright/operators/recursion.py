"""Recursive queries without a depth limit.

Spark's ``WITH RECURSIVE`` runs one job per level, has fixed depth and row limits, and cannot
deduplicate rows, so it never terminates on a cycle. These operators double the traversal depth
with each iteration instead. Every iteration is staged to shared storage.
"""

from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.skew import HotKeys, min_slice_rows, salted_join
from tablewright.storage.scratch import StagedResult, stage

# ``transitive_closure`` doubles its depth while sources average at most this many frontier paths.
NARROW_FRONTIER = 8

LINK = ("source", "target")


def find_roots(rows: DataFrame, node: str, parent: str) -> DataFrame:
    """Find the root of every unique ``node`` by pointer jumping along ``parent``.

    Returns ``node``, ``root_id``, ``steps_up`` and ``ending``: 'top' for a null parent, 'broken'
    for a missing parent, or 'loop' if the chain enters a cycle, in which case ``root_id`` and
    ``steps_up`` are null.
    """
    edges = rows.select(F.col(node).alias("node"), F.col(parent).alias("target"))
    known_nodes = edges.select(
        F.col("node").alias("target"), F.lit(True).alias("goes_on")
    )
    parent_exists = F.col("goes_on").isNotNull()
    pointers = salted_join(
        edges, known_nodes, ["target"], "left", identity=["node"]
    ).select(
        "node",
        F.when(parent_exists, F.col("target")).otherwise(F.col("node")).alias("target"),
        parent_exists.cast("bigint").alias("steps"),
        F.when(F.col("target").isNull(), "top")
        .when(~parent_exists, "broken")
        .alias("ending"),
    )
    is_resolved = F.col("ending").isNotNull()
    measures = {
        "ended": F.count_if(is_resolved),
        "longest": F.max(F.when(is_resolved, F.col("steps"))),
    }

    # Chains shorter than ``depth`` are resolved. Any longer chain would contain one of exactly
    # depth - 1 steps, so if there is none, every unresolved node leads to a cycle.
    state, depth = stage(pointers, **measures), 1
    while (
        state.measures["ended"] < state.count and state.measures["longest"] == depth - 1
    ):
        next_pointers = state.rows.toDF(
            "target", "next_target", "next_steps", "next_ending"
        )
        advanced = _join_staged(
            state, state.rows.where(~is_resolved), next_pointers, "target", "node"
        ).select(
            "node", "next_target", F.col("steps") + F.col("next_steps"), "next_ending"
        )
        state = _stage_next_state(
            state,
            state.rows.where(is_resolved).union(advanced).hint("rebalance"),
            measures,
        )
        depth *= 2
    return state.rows.select(
        F.col("node").alias(node),
        F.coalesce("ending", F.lit("loop")).alias("ending"),
        F.when(is_resolved, F.col("target")).alias("root_id"),
        F.when(is_resolved, F.col("steps")).cast("int").alias("steps_up"),
    )


def transitive_closure(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return every node pair connected by a directed path, with the shortest distance in ``hops``.

    A shortest path longer than ``depth`` starts with a shortest path of exactly ``depth`` hops,
    so only those frontier paths are extended. When sources have many of them, the extensions
    overlap heavily, so the iteration advances by less than ``depth`` to keep the join output
    close to the result size. Each iteration writes only the new pairs.
    """

    def build_frontier_measures(depth: int) -> dict[str, Column]:
        frontier_source = F.when(F.col("hops") == depth, F.col("source"))
        return {
            "paths": F.count(frontier_source),
            "sources": F.approx_count_distinct(frontier_source),
        }

    direct_paths = (
        edges.select(source, target).dropna().distinct().toDF("source", "target")
    )
    delta, depth = (
        stage(direct_paths.withColumn("hops", F.lit(1)), **build_frontier_measures(1)),
        1,
    )
    closure = delta.rows
    while delta.measures["paths"]:
        num_paths = delta.measures["paths"]
        num_sources = delta.measures["sources"]
        stride = max(1, min(depth, depth * NARROW_FRONTIER * num_sources // num_paths))
        frontier = delta.rows.where(F.col("hops") == depth).selectExpr(
            "source", "target AS via"
        )
        extensions = closure.where(F.col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended_paths = (
            _join_staged(delta, frontier, extensions, "via", "source")
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        depth += stride
        new_paths = extended_paths.join(closure, ["source", "target"], "left_anti")
        delta = stage(new_paths, **build_frontier_measures(depth))
        closure = closure.union(delta.rows)
    return closure.toDF(source, target, "hops")


def find_cycles(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each ``node`` on a cycle with its ``cycle_id``.

    ``cycle_id`` is the minimum id in the node's strongly connected component. Nodes in a
    component share the same minimum reachable id in each direction, so edges between nodes whose
    labels differ are removed. When the forward and backward ids are equal, they identify the
    component. This repeats on the remaining edges. No intermediate table exceeds twice the number
    of nodes or edges.
    """
    remaining = stage(
        _prune_terminal_edges(edges.select(source, target).toDF("source", "target"))
    )
    member_dfs = [edges.select(source, target).toDF("node", "cycle_id").limit(0)]
    while remaining.count:
        min_reachable = _find_min_reachable(remaining)
        forward_min = F.max_by("lowest", "forward")
        backward_min = F.min_by("lowest", "forward")
        labels = min_reachable.rows.groupBy("node").agg(
            F.array(forward_min, backward_min).alias("ends")
        )
        with_source_labels = _join_staged(
            remaining, remaining.rows, labels.toDF("source", "ends"), *LINK
        )
        with_both_labels = _join_staged(
            remaining,
            with_source_labels,
            labels.toDF("target", "others"),
            *reversed(LINK)
        )
        same_label_edges = stage(
            with_both_labels.where("ends = others").selectExpr(*LINK, "ends")
        )
        min_reachable.discard()
        is_resolved = F.col("ends")[0] == F.col("ends")[1]
        member_dfs.append(
            same_label_edges.rows.where(is_resolved).select("source", F.col("ends")[0])
        )
        remaining = _stage_next_state(
            remaining,
            _prune_terminal_edges(
                same_label_edges.rows.where(~is_resolved).select(*LINK)
            ),
            {},
        )
    remaining.discard()
    return reduce(DataFrame.union, member_dfs).distinct()


def topological_levels(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each ``node`` with its topological ``level`` and its ``cycle_id``, if any.

    The level is the length of the longest path from the node, with each cycle collapsed into a
    single node.
    """
    cycles = stage(find_cycles(edges, source, target)).rows
    condensed = edges.select(source, target).toDF(*LINK).dropna()
    for endpoint, opposite in (LINK, reversed(LINK)):
        condensed = salted_join(
            condensed,
            cycles.toDF(endpoint, "cycle_id"),
            [endpoint],
            "left",
            identity=[opposite],
        )
        condensed = condensed.withColumn(
            endpoint, F.coalesce("cycle_id", endpoint)
        ).drop("cycle_id")
    levels = _find_longest_paths(stage(condensed.where("source != target").distinct()))
    nodes = (
        edges.select(F.explode(F.array(source, target)).alias("node"))
        .dropna()
        .distinct()
    )
    node_components = nodes.join(cycles, "node", "left").withColumn(
        "source", F.coalesce("cycle_id", "node")
    )
    return salted_join(
        node_components, levels, ["source"], "left", identity=["node"]
    ).select("node", F.coalesce("length", F.lit(0)).alias("level"), "cycle_id")


def _prune_terminal_edges(edges: DataFrame) -> DataFrame:
    """Keep distinct edges with both a predecessor and a successor; only these can be on a cycle."""
    edges = edges.dropna().distinct()
    pruned = edges
    for endpoint, opposite in (LINK, reversed(LINK)):
        connecting_nodes = edges.select(F.col(opposite).alias(endpoint)).distinct()
        pruned = salted_join(
            pruned, connecting_nodes, [endpoint], "left_semi", identity=[opposite]
        )
    return pruned.select(*LINK)


def _find_min_reachable(edges: StagedResult) -> StagedResult:
    """Find the ``lowest`` id each ``node`` reaches, including itself, ``forward`` and backward.

    Each node takes the minimum label from its neighbours and from the lowest node it has reached
    so far, which speeds up convergence on long chains.
    """
    adjacency = edges.rows.selectExpr(
        "true AS forward", "source AS node", "target AS via"
    ).union(edges.rows.selectExpr("false", "target", "source"))
    self_loops = adjacency.select("forward", "via", "via")
    min_id = F.min(F.least("node", "via")).alias("lowest")
    initial_labels = adjacency.union(self_loops).groupBy("forward", "node").agg(min_id)
    state = stage(initial_labels, moved=F.count("*"))
    hot_keys = (
        HotKeys() if edges.count <= min_slice_rows(adjacency.sparkSession) else None
    )
    while state.measures["moved"]:
        labels = state.rows.select("forward", "node", "lowest")
        shortcuts = labels.selectExpr(
            "forward", "node", "lowest AS via", "lowest AS before"
        )
        neighbours = adjacency.unionByName(shortcuts, allowMissingColumns=True)
        neighbour_labels = labels.withColumnRenamed("node", "via")
        updated_labels = (
            salted_join(
                neighbours,
                neighbour_labels,
                ["forward", "via"],
                "inner",
                identity=["node"],
                hot=hot_keys,
            )
            .groupBy("forward", "node")
            .agg(F.min("lowest").alias("lowest"), F.min("before").alias("before"))
        )
        state = _stage_next_state(
            state,
            updated_labels,
            {"moved": F.count_if(F.col("lowest") < F.col("before"))},
        )
    return state


def _find_longest_paths(edges: StagedResult) -> DataFrame:
    """Return the ``length`` of the longest path from each ``source`` in a DAG.

    Each iteration extends a source's current longest path and each of its edges with the longest
    known path from their endpoints. Along a chain, this doubles the length per iteration.
    """
    direct_paths = edges.rows.select(*LINK, F.lit(1).alias("length"))
    longest_path_aggs = F.max_by("target", "length").alias("target"), F.max(
        "length"
    ).alias("length")
    state = stage(
        direct_paths.groupBy("source").agg(*longest_path_aggs), total=F.sum("length")
    )
    previous_total = None
    while state.measures["total"] != previous_total:
        previous_total = state.measures["total"]
        extensions = state.rows.toDF("target", "end", "more")
        paths = _join_staged(
            edges,
            direct_paths.union(state.rows),
            extensions,
            "target",
            "source",
            "left",
        )
        extended_paths = paths.selectExpr(
            "source",
            "coalesce(end, target) AS target",
            "length + coalesce(more, 0) AS length",
        )
        longest_paths = extended_paths.groupBy("source").agg(*longest_path_aggs)
        state = _stage_next_state(state, longest_paths, {"total": F.sum("length")})
    edges.discard()
    return state.rows.drop("target")


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each ``node`` with the minimum id (``group_id``) and ``group_size`` of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), until every node points directly to its component's minimum.
    Edges always point from ``high`` to ``low``, and the edge count never grows.
    """
    oriented_edges = edges.where(F.col(source) != F.col(target)).select(
        F.greatest(source, target).alias("high"), F.least(source, target).alias("low")
    )
    state = stage(oriented_edges.distinct())
    star_steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while state.count and unchanged_steps < 2:
        updated_edges = (
            next(star_steps)(state)
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        state = _stage_next_state(state, updated_edges, {"moved": F.bool_or("moved")})
        unchanged_steps = 0 if state.measures["moved"] else unchanged_steps + 1

    nodes = edges.select(F.explode(F.array(source, target)).alias("node")).dropna()
    node_components = (
        nodes.withColumn("group_id", F.col("node"))
        .union(state.rows.select("high", "low"))
        .groupBy("node")
        .agg(F.min("group_id").alias("group_id"))
    )
    edge_counts = state.rows.groupBy(F.col("low").alias("group_id")).count()
    return _join_staged(
        state, node_components, edge_counts, "group_id", "node", "left"
    ).select(
        "node", "group_id", (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    )


def _min_neighbours(state: StagedResult) -> DataFrame:
    return state.rows.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(state: StagedResult) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(state).withColumnRenamed("high", "low")
    return _join_staged(
        state, state.rows, min_neighbours, "low", "high", "left"
    ).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(state: StagedResult) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    is_changed = F.col("low") != F.col("lowest")
    return _join_staged(
        state, state.rows, _min_neighbours(state), "high", "low"
    ).select(
        F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        is_changed.alias("moved"),
    )


def _join_staged(
    state: StagedResult,
    left: DataFrame,
    right: DataFrame,
    key: str,
    identity: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join, skipping hot key detection when ``state`` fits in one slice.

    Assumes that no key in ``left`` has more rows than ``state``.
    """
    hot_keys = HotKeys() if state.count <= min_slice_rows(left.sparkSession) else None
    return salted_join(left, right, [key], how, identity=[identity], hot=hot_keys)


def _stage_next_state(
    state: StagedResult, rows: DataFrame, measures: dict
) -> StagedResult:
    next_state = stage(rows, **measures)
    state.discard()
    return next_state
