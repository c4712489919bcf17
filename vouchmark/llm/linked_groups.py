"""Connected components of a graph of 64-bit hashes, computed by contracting bounded-size partitions.

Each task receives all edges of a subset of nodes and relabels each node with the smallest node in its local component.
The contracted graph is much smaller, and is processed recursively until no cross-partition edges remain.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from vouchmark.operators.joins import find_skewed_keys, lookup_join, salted_join
from vouchmark.workspace import materialize, materialize_with_count

LINKS_PER_TASK = 500_000

_COMPONENTS_SCHEMA = "node long, component long"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for both endpoints of each ``src, dst`` edge. A component's ID is one of its nodes."""
    edges, n_edges = materialize_with_count(edges)
    n_partitions = max(1, math.ceil(n_edges / LINKS_PER_TASK))
    directed_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    if n_partitions == 1:
        return materialize(
            directed_edges.coalesce(1).mapInArrow(_local_union_find, _COMPONENTS_SCHEMA)
        )
    # Range partitioning colocates a node's edges, unless there are so many that they must be split.
    local_components = directed_edges.repartitionByRange(
        n_partitions, "src", "dst"
    ).mapInArrow(_local_union_find, _COMPONENTS_SCHEMA)
    labels = materialize(
        local_components.groupBy("node").agg(F.min("component").alias("component"))
    )
    relabelled = edges
    for join_key, salt_col in (("src", "dst"), ("dst", "src")):
        skewed_keys = find_skewed_keys(edges, join_key, salt_col, n_edges)
        relabelled = lookup_join(
            relabelled,
            labels.toDF(join_key, f"new_{join_key}"),
            join_key,
            "inner",
            salt_col,
            skewed_keys,
        )
    endpoints = least("new_src", "new_dst").alias("src"), greatest(
        "new_src", "new_dst"
    ).alias("dst")
    contracted_components = find_connected_components(
        relabelled.select(*endpoints).where("src != dst").distinct()
    )
    joined = salted_join(
        labels,
        contracted_components.toDF("component", "final"),
        "component",
        "left",
        "node",
        2 * n_edges,
    )
    return materialize(
        joined.select("node", coalesce("final", "component").alias("component"))
    )


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: attach each root to its smallest neighbour, compress paths, and repeat."""
    edges = pa.Table.from_batches(
        list(batches), pa.schema({"src": pa.int64(), "dst": pa.int64()})
    )
    nodes, node_indices = np.unique(
        np.append(edges["src"].to_numpy(), edges["dst"].to_numpy()), return_inverse=True
    )
    (src, dst), roots = np.split(node_indices, 2), np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    unique_src = np.unique(src)
    yield pa.record_batch(
        {"node": nodes[unique_src], "component": nodes[roots[unique_src]]}
    )
