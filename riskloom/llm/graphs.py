"""Graph algorithms that run in a logarithmic number of joins. Each step is materialized to avoid recomputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import Previous, with_ordered_columns
from riskloom.sources.scratch import RollingTable, materialize

SMALL_TREE_NODES = 256


def connected_components(input_edges: DataFrame, num_partitions: int) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``root``, the smallest node in its component.

    Roots have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star. Neither step collects a node's neighbours or increases the edge
    count, so the same ``num_partitions`` works for every iteration.
    """
    directed_edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    checkpoint = RollingTable()
    edges = checkpoint.replace(
        directed_edges.filter("node != root").distinct().coalesce(num_partitions)
    )
    while not _has_converged(edges):
        for step in (_large_star, _small_star):
            edges = checkpoint.replace(step(edges).coalesce(num_partitions))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, points_down)")
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("edges"), F.sum("points_down").alias("down")
    )
    return degrees.filter("down > 0 AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_lookup(edges, min_neighbours, ["root"], "node", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    updated_edges = join_lookup(edges, min_neighbours, ["node"], "root").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )
    return updated_edges.distinct()


def depth_first_order(
    nodes: DataFrame, small_tree_nodes: int = SMALL_TREE_NODES
) -> DataFrame:
    """Compute the zero-based depth-first (preorder) ``position`` and ``depth`` of each (``tree``, ``node``).

    ``nodes`` must be materialized and also contain each node's ``parent`` and ``tree_size``. Nodes are
    numbered 1, 2, ... within a tree, each higher than its parent. Siblings are visited in ascending order.

    Trees with at most ``small_tree_nodes`` nodes are traversed within a single row. Larger trees stay distributed.
    """
    is_small_tree = F.col("tree_size") <= small_tree_nodes
    small_tree_order = _order_by_paths(nodes.filter(is_small_tree))
    max_tree_size = nodes.agg(F.max("tree_size")).first()[0] or 0
    if max_tree_size <= small_tree_nodes:
        return small_tree_order
    return small_tree_order.union(
        _order_by_pointer_jumping(nodes.filter(~is_small_tree), max_tree_size)
    )


def _order_by_paths(nodes: DataFrame) -> DataFrame:
    """Compute the depth-first order by sorting each tree's root-to-node paths."""

    def append_path(acc: Column, member: Column) -> Column:
        parent_path = F.coalesce(F.get(acc, (member.parent - 1).cast("int")), F.array())
        return F.concat(acc, F.array(F.concat(parent_path, F.array(member.node))))

    paths = F.aggregate("members", F.array().cast("array<array<bigint>>"), append_path)
    return (
        nodes.groupBy("tree")
        .agg(F.sort_array(F.collect_list(F.struct("node", "parent"))).alias("members"))
        .select("tree", F.posexplode(F.sort_array(paths)).alias("place", "path"))
        .selectExpr(
            "tree",
            "element_at(path, -1) AS node",
            "bigint(place) AS position",
            "bigint(size(path) - 1) AS depth",
        )
    )


def _order_by_pointer_jumping(nodes: DataFrame, max_tree_size: int) -> DataFrame:
    """Compute the depth-first order for trees of any size in a logarithmic number of joins.

    Builds an Euler tour (Tarjan and Vishkin, 1985) with one entry event and one exit event per node, each
    pointing to its predecessor. Every iteration doubles the pointer distance and accumulates the entry and
    exit counts. No two events share a pointer target, so neither deep nor wide trees produce a hot key.
    """
    prev_sibling = {"elder": Previous("node")}
    entries = with_ordered_columns(
        nodes, ["node"], prev_sibling, ["tree", "parent"]
    ).selectExpr(
        "tree",
        "tree_size",
        "2 * node AS stop",
        "coalesce(2 * elder + 1, 2 * parent) AS back",
    )
    # A node's exit follows its last child's exit, or its own entry if it is a leaf.
    exit_candidates_expr = (
        "stack(2, 2 * node + 1, 2 * node, 2 * parent + 1, 2 * node + 1) AS (stop, back)"
    )
    exits = (
        nodes.selectExpr("tree", "tree_size", exit_candidates_expr)
        .filter("stop IS NOT NULL")
        .groupBy("tree", "tree_size", "stop")
        .agg(F.max("back").alias("back"))
    )
    events = materialize(
        entries.union(exits).selectExpr(
            "*", "1 - stop % 2 AS entered", "stop % 2 AS exited"
        )
    )

    completed, jump_distance = events.limit(0), 1
    while jump_distance < 2 * max_tree_size:
        events = materialize(
            _jump_pointers(events.filter(2 * F.col("tree_size") > jump_distance))
        )
        jump_distance *= 2
        completed = completed.union(
            events.filter(2 * F.col("tree_size") <= jump_distance)
        )
    return completed.filter("stop % 2 = 0").selectExpr(
        "tree",
        "stop DIV 2 AS node",
        "entered - 1 AS position",
        "entered - exited - 1 AS depth",
    )


def _jump_pointers(events: DataFrame) -> DataFrame:
    predecessors = events.selectExpr(
        "tree", "stop AS back", "struct(back, entered, exited) AS earlier"
    )
    # Pointers that have passed the start of the tour are null. Give each a unique join key to avoid skew.
    salted_events = events.withColumn("back", F.coalesce("back", -1 - F.col("stop")))
    return salted_events.join(predecessors, ["tree", "back"], "left").selectExpr(
        "tree",
        "tree_size",
        "stop",
        "earlier.back",
        "entered + coalesce(earlier.entered, 0) AS entered",
        "exited + coalesce(earlier.exited, 0) AS exited",
    )
