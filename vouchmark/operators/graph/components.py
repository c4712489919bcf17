"""Connected and strongly connected components of a graph of ``src, dst`` edges.

Each component is labelled with one of its own nodes. Hashes replace the random choices of the textbook algorithms
so that task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from vouchmark.operators.graph.forest import resolve_rooted_chains
from vouchmark.operators.joins import find_skewed_keys, lookup_join, salted_join
from vouchmark.operators.reshape import explode_records, union_all
from vouchmark.workspace import LoopState, materialize

_ENDPOINT_COLUMNS = ("src", "dst")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``forward`` true for the original direction."""
    src, dst = map(col, _ENDPOINT_COLUMNS)
    return edges.select(
        explode_records(
            [
                dict(src=src, dst=dst, forward=True),
                dict(src=dst, dst=src, forward=False),
            ]
        )
    )


def build_star_edges(
    df: DataFrame, node_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Connect nodes that share non-null ``group_cols`` values, with an edge from each to the group's lowest node."""
    members = df.select(*group_cols, col(node_col).alias("src")).dropna()
    centres = members.groupBy(*group_cols).agg(
        F.min("src").alias("dst"), F.max("src").alias("highest")
    )
    return salted_join(
        members, centres.where(col("dst") != col("highest")), group_cols, "inner", "src"
    ).select(*_ENDPOINT_COLUMNS)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to another node, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the minimum of
    its neighbourhood under a pseudorandom ordering, which merges a constant fraction of the nodes. The graph shrinks
    geometrically regardless of its diameter, and the mappings are then composed in reverse order.
    """
    state = LoopState()
    graph, edge_count = state.save(_to_undirected(edges))
    if not edge_count:
        return graph.toDF("node", "component")
    mappings: list[tuple[DataFrame, int]] = []
    while edge_count:
        # Reuse each ordering for two iterations so a high-degree node merges all its neighbours, not half each time.
        seed = len(mappings) // 2
        representative = F.min(
            least(_random_order_key("src", seed), _random_order_key("dst", seed))
        )["node"]
        neighbourhoods = add_reverse_edges(graph).groupBy(col("src").alias("node"))
        mapping = materialize(neighbourhoods.agg(representative.alias("component")))
        mappings.append((mapping, 2 * edge_count))
        relabelled_edges = _join_endpoint_attribute(
            graph, edge_count, mapping, "component"
        )
        graph, edge_count = state.save(
            _to_undirected(
                relabelled_edges.select("src_component", "dst_component").toDF(
                    *_ENDPOINT_COLUMNS
                )
            )
        )

    components, _ = mappings.pop()
    for mapping, max_nodes in reversed(mappings):
        composed = salted_join(
            mapping,
            components.toDF("component", "final"),
            "component",
            "left",
            "node",
            max_nodes,
        )
        components = composed.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node on a cycle. Some other nodes may appear as singleton components.

    Each iteration trims dangling edges, then labels every node with its minimum ancestor and minimum descendant
    under a pseudorandom ordering. If the two labels match, they identify the node's component. All nodes of any
    remaining component share the same label pair, so edges between different pairs are dropped.
    """
    state = LoopState()
    graph, edge_count = state.save(
        edges.select(*_ENDPOINT_COLUMNS).where(col("src") != col("dst")).distinct()
    )
    component_dfs = [
        edges.select(*_ENDPOINT_COLUMNS).limit(0).toDF("node", "component")
    ]
    while edge_count:
        prev_edge_count = edge_count
        graph, edge_count = state.save(_trim_dangling_edges(graph, edge_count))
        # Trimming is cheap but shortens a chain one edge at a time, so repeat it only while it removes enough edges.
        if edge_count < 0.75 * prev_edge_count:
            continue
        labels = _propagate_min_labels(graph, edge_count, seed=len(component_dfs))
        is_resolved = col("labels.above") == col("labels.below")
        component_dfs.append(
            labels.where(is_resolved).select(
                "node", col("labels.above").alias("component")
            )
        )
        unresolved_edges = _join_endpoint_attribute(
            graph, edge_count, labels.where(~is_resolved), "labels"
        )
        graph, edge_count = state.save(
            unresolved_edges.where(col("src_labels") == col("dst_labels")).select(
                *_ENDPOINT_COLUMNS
            )
        )
        # Slow progress indicates long acyclic chains, which are faster to prune than to split by label.
        if edge_count > 0.5 * prev_edge_count:
            graph, edge_count = state.save(_prune_source_trees(graph))
    return union_all(component_dfs)


def _propagate_min_labels(graph: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Return ``node, labels``: the minimum ancestor (``above``) and descendant (``below``) in pseudorandom order.

    Each node receives labels from its neighbours and from the node it is currently labelled with. This pointer
    jumping propagates a label along a long path in a logarithmic number of iterations. Eventually a whole component
    receives from a single node, so the join is salted.
    """
    state = LoopState()
    arcs = add_reverse_edges(graph)
    endpoints = arcs.select(
        "forward",
        explode(array(*_ENDPOINT_COLUMNS)).alias("node"),
        _random_order_key("src", seed).alias("label"),
    )
    labels = endpoints.groupBy("forward", "node").agg(F.min("label").alias("label"))
    changed = True
    while changed:
        shortcuts = labels.select(
            col("label.node").alias("src"), col("node").alias("dst"), "forward"
        )
        src_labels = labels.select("forward", col("node").alias("src"), "label")
        # Row count upper bound: two arcs per edge, plus at most two shortcuts per endpoint.
        messages = salted_join(
            arcs.unionByName(shortcuts),
            src_labels,
            ["forward", "src"],
            "inner",
            "dst",
            6 * edge_count,
        )
        updated_labels = (
            labels.select("forward", "node", "label", col("label").alias("previous"))
            .unionByName(
                messages.select("forward", col("dst").alias("node"), "label"),
                allowMissingColumns=True,
            )
            .groupBy("forward", "node")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("previous")).alias("changed"),
            )
        )
        labels, changed = state.save(updated_labels, col("changed"))
    is_forward = col("forward")
    label_node = col("label.node")
    label_pair = struct(
        F.max(when(is_forward, label_node)).alias("above"),
        F.max(when(~is_forward, label_node)).alias("below"),
    )
    return labels.groupBy("node").agg(label_pair.alias("labels"))


def _trim_dangling_edges(graph: DataFrame, edge_count: int) -> DataFrame:
    """Keep only edges with both a predecessor and a successor edge, since no other edge can be on a cycle."""
    trimmed = graph
    for endpoint, other_endpoint in (_ENDPOINT_COLUMNS[::-1], _ENDPOINT_COLUMNS):
        valid_nodes = graph.select(col(other_endpoint).alias(endpoint)).distinct()
        skewed_keys = find_skewed_keys(graph, endpoint, other_endpoint, edge_count)
        trimmed = lookup_join(
            trimmed, valid_nodes, endpoint, "left_semi", other_endpoint, skewed_keys
        )
    return trimmed


def _prune_source_trees(graph: DataFrame) -> DataFrame:
    """Remove chains and trees of any depth that are reachable only from a single source node (in-degree zero)."""
    is_incoming = ~col("forward")
    neighbourhoods = (
        add_reverse_edges(graph).withColumnRenamed("src", "node").groupBy("node")
    )
    # Make a node with multiple incoming edges its own parent, so that chains through it never resolve to a root.
    parent = when(count_if(is_incoming) > 1, col("node")).otherwise(
        F.max(when(is_incoming, col("dst")))
    )
    tree_nodes = resolve_rooted_chains(
        materialize(neighbourhoods.agg(parent.alias("parent")))
    )
    return salted_join(
        graph, tree_nodes.select(col("node").alias("src")), "src", "left_anti", "dst"
    )


def _join_endpoint_attribute(
    graph: DataFrame, edge_count: int, nodes: DataFrame, column: str
) -> DataFrame:
    """Return the edges between the given nodes, adding their ``column`` as ``src_<column>`` and ``dst_<column>``."""
    edges = graph
    for endpoint, other_endpoint in (_ENDPOINT_COLUMNS, _ENDPOINT_COLUMNS[::-1]):
        endpoint_attrs = nodes.select("node", column).toDF(
            endpoint, f"{endpoint}_{column}"
        )
        edges = lookup_join(
            edges,
            endpoint_attrs,
            endpoint,
            "inner",
            other_endpoint,
            find_skewed_keys(graph, endpoint, other_endpoint, edge_count),
        )
    return edges


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("src") != col("dst"))
    return non_loop_edges.select(
        least(*_ENDPOINT_COLUMNS).alias("src"),
        greatest(*_ENDPOINT_COLUMNS).alias("dst"),
    ).distinct()


def _random_order_key(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
    )
