"""Operators on parent-pointer forests, given as one ``node, parent`` row per non-root node.

Both operators use pointer jumping, which doubles the distance covered in each iteration, so a chain of a million
nodes takes twenty iterations. Leaves, usually most of the nodes, are excluded from the loop. Input may contain cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from vouchmark.operators.joins import salted_join
from vouchmark.workspace import LoopState, materialize_with_count


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``node, parent, root, depth`` for every node, including roots.

    ``root`` and ``depth`` are null for nodes whose parent chain leads into a cycle.
    """
    nodes, node_count = materialize_with_count(_build_node_table(parents))
    parent_roots = resolve_rooted_chains(
        nodes.where(col("children") > 0)
    ).withColumnRenamed("node", "parent")
    is_root = isnull("parent")
    return salted_join(
        nodes, parent_roots, "parent", "left", "node", node_count
    ).select(
        "node",
        "parent",
        when(is_root, col("node")).otherwise(col("top")).alias("root"),
        when(is_root, 0).otherwise(col("depth") + 1).alias("depth"),
    )


def compute_subtree_stats(parents: DataFrame) -> DataFrame:
    """Return ``node, children, descendants, height`` for every non-leaf node whose parent chain reaches a root.

    At jump distance k, each node has counted its descendants down to k levels, and ``top`` is its k-th ancestor.
    Adding that count to ``top`` doubles the distance without materializing ancestor-descendant pairs.
    """
    state = LoopState()
    has_ancestor = isnotnull("top")
    internal_nodes = (
        _build_node_table(parents)
        .where(col("children") > 0)
        .withColumnRenamed("parent", "top")
    )
    nodes, active_count = state.save(
        internal_nodes.withColumns(
            {"descendants": col("children"), "height": lit(1).cast("bigint")}
        ),
        has_ancestor,
    )
    jump_distance = 1
    while active_count:
        active_nodes = nodes.where(has_ancestor)
        ancestors = active_nodes.select(
            col("node").alias("top"), col("top").alias("next_top")
        )
        joined = salted_join(
            active_nodes, ancestors, "top", "inner", "node", active_count
        )
        next_pointers = joined.select("node", col("next_top").alias("top"))
        contributions = active_nodes.select(
            col("top").alias("node"),
            "descendants",
            (col("height") + jump_distance).alias("height"),
        )
        merged = (
            nodes.drop("top")
            .unionByName(contributions, allowMissingColumns=True)
            .unionByName(next_pointers, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.sum("descendants").alias("descendants"),
                *(F.max(name).alias(name) for name in ("children", "top", "height")),
            )
        )
        nodes, next_active_count = state.save(merged, has_ancestor)
        if next_active_count == active_count:
            break
        active_count = next_active_count
        jump_distance = 2 * jump_distance
    return nodes.where(~has_ancestor).select(
        "node", "children", "descendants", "height"
    )


def resolve_rooted_chains(nodes: DataFrame) -> DataFrame:
    """Return ``node, top, depth`` for nodes that reach a root, ``top``. Input must include roots, with null parents."""
    state = LoopState()
    is_unresolved = ~col("ended")
    initial_chains = nodes.select(
        "node",
        coalesce("parent", "node").alias("top"),
        isnotnull("parent").cast("bigint").alias("depth"),
        isnull("parent").alias("ended"),
    )
    chains, unresolved_count = initial_chains, None
    while unresolved_count != 0:
        ancestors = chains.select(
            col("node").alias("top"), struct("top", "depth", "ended").alias("above")
        )
        advanced_chains = salted_join(
            chains.where(is_unresolved),
            ancestors,
            "top",
            "inner",
            "node",
            unresolved_count,
        ).select(
            "node",
            "above.top",
            (col("depth") + col("above.depth")).alias("depth"),
            "above.ended",
        )
        chains, next_unresolved_count = state.save(
            chains.where("ended").unionByName(advanced_chains), is_unresolved
        )
        # Each iteration resolves at least the shortest rooted chain, so no progress means the rest lead into cycles.
        if next_unresolved_count == unresolved_count:
            break
        unresolved_count = next_unresolved_count
    return chains.where("ended").drop("ended")


def _build_node_table(parents: DataFrame) -> DataFrame:
    """Return ``node, parent, children`` for every node. Roots have a null parent."""
    endpoints = parents.select(
        stack(lit(2), "node", "parent", lit(0), "parent", lit(None), lit(1))
    )
    return (
        endpoints.toDF("node", "parent", "children")
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), F.sum("children").alias("children"))
    )
