"""Propagation along ``src, dst`` edges for a fixed number of steps: breadth-first search and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from vouchmark.operators.graph.components import add_reverse_edges
from vouchmark.operators.joins import find_skewed_keys, lookup_join, salted_join
from vouchmark.operators.reshape import union_all
from vouchmark.workspace import LoopState, materialize, materialize_with_count

_STEPS_PER_JOB = 5


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Return ``node, hops, seed`` for every node within ``max_hops`` of a seed, breaking ties by lowest seed.

    Runs a multi-source breadth-first search with one row per node, so a high-degree node is expanded only once.
    """
    state = LoopState()
    skewed_keys = find_skewed_keys(edges, "src", "dst")
    visited, frontier_size = state.save(
        seeds.distinct().withColumns({"hops": lit(0), "seed": col("node")})
    )
    for hops in range(1, max_hops + 1):
        if not frontier_size:
            break
        frontier = visited.where(col("hops") == hops - 1).select(
            col("node").alias("src"), "seed"
        )
        neighbours = lookup_join(
            edges, frontier, "src", "inner", "dst", skewed_keys
        ).select("dst", lit(hops), "seed")
        nearest = (
            visited.union(neighbours)
            .groupBy("node")
            .agg(F.min(struct("hops", "seed")).alias("best"))
        )
        visited, frontier_size = state.save(
            nearest.select("node", "best.*"), col("hops") == hops
        )
    return visited


def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return ``node, in_degree, rank`` after exactly ``steps`` iterations from uniform ranks. Edges must be distinct.

    Dangling nodes distribute their rank over all nodes, so each iteration gives every node the same base rank. A
    node's rank is then a weighted sum of per-hop contributions, where hop k is the mass received after k hops if
    every node sends 1. Contributions are independent of the base ranks, which are solved for afterwards. Hop k only
    includes nodes at the end of a k-edge path, so on a mostly tree-shaped graph all but the first few hops are tiny.
    """
    edges_by_node = add_reverse_edges(edges).groupBy(col("src").alias("node"))
    nodes, node_count = materialize_with_count(
        edges_by_node.agg(
            count_if("forward").alias("out_degree"),
            count_if(~col("forward")).alias("in_degree"),
        )
    )
    out_weights = nodes.select(
        col("node").alias("src"), try_divide(lit(damping), "out_degree").alias("share")
    )
    contributions = _propagate_rank(
        *materialize_with_count(
            salted_join(edges, out_weights, "src", "inner", "dst", node_count)
        ),
        steps,
    )

    mass_by_hop = {
        0: float(node_count),
        **dict(contributions.groupBy("hop").sum("amount").collect()),
    }
    base_ranks = [1 / max(node_count, 1)]
    for step in range(1, steps + 1):
        # Ranks sum to 1, so the base rank is the mass not propagated along edges, divided evenly among the nodes.
        propagated_mass = sum(
            base_ranks[step - hop] * mass_by_hop.get(hop, 0.0)
            for hop in range(1, step + 1)
        )
        base_ranks.append((1 - propagated_mass) / max(node_count, 1))

    hop_weight = get(lit(base_ranks[::-1]), col("hop"))
    incoming_rank = contributions.groupBy("node").agg(
        F.sum(col("amount") * hop_weight).alias("received")
    )
    rank = zeroifnull("received") + base_ranks[-1]
    return nodes.join(incoming_rank, "node", "left").select(
        "node", "in_degree", rank.alias("rank")
    )


def _propagate_rank(edges: DataFrame, edge_count: int, steps: int) -> DataFrame:
    """Return ``node, amount, hop`` contributions for hops 1 to ``steps``, pruning edges that later hops cannot use."""

    def aggregate_messages(messages: DataFrame, hop: int) -> DataFrame:
        amount = F.sum(col("amount") * col("share"))
        return messages.groupBy(col("dst").alias("node")).agg(
            amount.alias("amount"), lit(hop).alias("hop")
        )

    frontier = materialize(
        aggregate_messages(edges.withColumn("amount", lit(1.0)), hop=1)
    )
    contribution_dfs, state = [frontier], LoopState()
    for first_hop in range(2, steps + 1, _STEPS_PER_JOB):
        active_nodes = frontier.select(col("node").alias("src"))
        edges, edge_count = state.save(
            salted_join(edges, active_nodes, "src", "left_semi", "dst", edge_count)
        )
        if not edge_count:
            break
        hops = range(first_hop, min(first_hop + _STEPS_PER_JOB, steps + 1))
        batch = []
        for hop in hops:
            src_amounts = frontier.select(col("node").alias("src"), "amount")
            frontier = aggregate_messages(
                salted_join(edges, src_amounts, "src", "inner", "dst", edge_count), hop
            )
            batch.append(frontier)
        contribution_dfs.append(materialize(union_all(batch)))
        frontier = contribution_dfs[-1].where(col("hop") == hops[-1])
    return union_all(contribution_dfs)
