"""Compare the sets of a candidate block (``arena``) in bounded-size *tiles*, emitting only edges between components.

The first pass hash-partitions each candidate block into small buckets, one tile per bucket. This fully resolves a small
block and connects most members of a large one at linear cost. Blocks that still span several components are then split
into sub-blocks, and each tile is a pair of sub-blocks. Most pairs can be skipped: those where both sub-blocks are in
the block's largest component by weight (its ``core``), and those containing no host set (``hosts`` is false for all).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    concat,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from vouchmark.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from vouchmark.llm.corpus import join_lookup
from vouchmark.llm.minhash import MinHash

# Approximate maximum shingles per sub-block. Each set adds a fixed overhead, which also bounds the number of sets.
BLOCK_SHINGLES = 1_000_000
_SHINGLES_PER_SET = 1_000
# When few sets are outside the core, replicating them is cheap, so sub-blocks shrink, down to this fraction of the max.
_MIN_BLOCK_FRACTION = 1 / 32
# Sub-block kinds that each kind pairs with: 0 non-core hosts, 1 non-core non-hosts, 2 core hosts, 3 core non-hosts.
_TILES_BY_SIDE = ((0, 1, 2, 3), (0, 2), (0, 1), (0,))


def deal_hands(members: DataFrame) -> DataFrame:
    """Add the bucket count (``hands``) and node's bucket (``tiles``) to materialized ``find_candidate_blocks`` output."""
    weight = greatest(
        col("n_shingles") + _SHINGLES_PER_SET, lit(_MIN_BLOCK_FRACTION * BLOCK_SHINGLES)
    )
    bucket_counts = members.groupBy("arena").agg(
        ceil(F.sum(weight) / BLOCK_SHINGLES).alias("hands")
    )
    bucket_id = xxhash64("arena", pmod(xxhash64("arena", "node"), "hands"))
    return join_lookup(members, bucket_counts, "arena", "inner", "node").withColumn(
        "tiles", array(bucket_id)
    )


def plan_tiles(members: DataFrame) -> DataFrame:
    """Return ``node, component`` and the ``tiles`` needed to compare the node with every member it could link to."""
    kinds = range(len(_TILES_BY_SIDE))
    weight = col("n_shingles") + _SHINGLES_PER_SET
    component_weights = members.groupBy("arena", "component").agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * col("hosts").cast("int")).alias("hosting"),
    )
    core = F.max(struct("weight", "hosting", "component"))
    non_core_weight = F.sum("weight") - core["weight"]
    non_core_host_weight = F.sum("hosting") - core["hosting"]
    kind_weights = (
        non_core_host_weight,
        non_core_weight - non_core_host_weight,
        core["hosting"],
        core["weight"] - core["hosting"],
    )
    subblock_size = least(
        greatest(non_core_weight, lit(_MIN_BLOCK_FRACTION * BLOCK_SHINGLES)),
        lit(BLOCK_SHINGLES),
    )
    subblock_counts = when(
        F.sum("weight") > 2 * subblock_size,
        array(*(ceil(kind_weight / subblock_size) for kind_weight in kind_weights)),
    )
    plans = component_weights.groupBy("arena").agg(
        when(non_core_weight > 0, core["component"]).alias("core"),
        subblock_counts.alias("blocks"),
    )

    kind = 2 * (col("component") == col("core")).cast("int") + (~col("hosts")).cast(
        "int"
    )
    subblock_id = pmod("node", get("blocks", kind)) * len(kinds) + kind

    def get_partner_ids(other_kind: int) -> Column:
        count = col("blocks")[other_kind]
        ids = sequence(
            lit(other_kind).cast("long"), count * len(kinds) - 1, lit(len(kinds))
        )
        return when(
            kind.isin(*_TILES_BY_SIDE[other_kind]) & (count > 0), ids
        ).otherwise(array())

    partner_ids = array_remove(concat(*map(get_partner_ids, kinds)), subblock_id)
    pair_tiles = transform(
        partner_ids,
        lambda other_id: xxhash64(
            "arena", least(subblock_id, other_id), greatest(subblock_id, other_id)
        ),
    )
    tiles = when(isnull("blocks"), array("arena")).otherwise(pair_tiles)
    planned_df = join_lookup(
        members, plans.dropna(subset="core"), "arena", "inner", "node"
    )
    return planned_df.select("node", "component", tiles.alias("tiles")).where(
        size("tiles") > 0
    )


def find_edges_in_tiles(
    tile_assignments: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the sets within each tile and return ``src, dst`` edges between components."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(_find_spanning_edges(tile, minhash), np.int64).reshape(-1, 2)
        return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

    assigned_sets = join_lookup(
        sets,
        tile_assignments.select("node", "component", "tiles"),
        "node",
        "inner",
        "node",
    )
    exploded_df = assigned_sets.withColumn("tile", explode("tiles")).drop(
        "tiles", "node"
    )
    # Range partitioning balances sets across tasks; hash partitioning could put several large tiles in one task.
    return (
        exploded_df.repartitionByRange("tile")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "src long, dst long")
    )


def _find_spanning_edges(tile: pa.Table, minhash: MinHash) -> list[tuple[int, int]]:
    """Return a spanning forest over the components connected by the tile's matching pairs."""
    shingles, offsets = flatten_list_array(tile["shingles"].combine_chunks())
    signatures = flatten_list_array(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    components = tile["component"].to_numpy().copy()
    sizes = np.diff(offsets)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    shared_counts = sums(np.bincount(codes)[codes] > 1, offsets)
    last_seen_in = np.zeros(len(codes), int)
    edges = []
    for i in range(1, len(tile)):
        can_match = minhash.linked(
            np.minimum(shared_counts[:i], shared_counts[i]), sizes[:i] + sizes[i]
        )
        candidates = np.flatnonzero(can_match & (components[:i] != components[i]))
        candidates = candidates[
            minhash.estimate_many(signatures[candidates], signatures[i])
            >= minhash.least_estimate
        ]
        if not len(candidates):
            continue
        last_seen_in[codes[offsets[i] : offsets[i + 1]]] = i
        overlaps = sums(
            last_seen_in[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
            == i,
            lengths_to_offsets(sizes[candidates]),
        )
        matched_components = np.unique(
            components[
                candidates[minhash.linked(overlaps, sizes[candidates] + sizes[i])]
            ]
        )
        edges += [(component, components[i]) for component in matched_components]
        components[np.isin(components, matched_components)] = components[i]
    return edges
