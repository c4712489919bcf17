"""Exact prefix and positional filters for matches between components (Xiao, Wang, Lin and Yu, 2008).

Order each set's shingles by ascending frequency. The overlap of two sets is at most the number of shingles each has
from their first common shingle onward. For a matching pair, that shingle must therefore be in a short *prefix* of both
sets, and its position gives an upper bound on the other set's size (the ``reach`` column). Pages that share a long
template but differ too much elsewhere have no candidates within that bound and are pruned. The filters only need
per-shingle aggregates and never generate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    floor,
    row_number,
    when,
    zeroifnull,
)

from vouchmark.llm.corpus import join_lookup
from vouchmark.llm.minhash import MinHash
from vouchmark.workspace import materialize


def find_candidate_blocks(
    nodes: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign ``node, n_shingles, component`` rows to blocks so that every possible match shares a block.

    Only matches between different components are considered. The smaller set of such a pair has ``hosts`` set to true
    in that block. The blocking key, ``arena``, is the minimum node id for a prefix shingle, so nodes that share many
    shingles still share only a few blocks.
    """
    size = col("n_shingles")
    max_match_size = col("reach")
    prefixes = materialize(
        _compute_prefixes(
            _explode_shingles(
                _filter_by_shared_shingles(nodes, shingle_sets, minhash), shingle_sets
            ),
            minhash,
        )
    )
    bounds = prefixes.groupBy("shingle").agg(
        F.min(size).alias("smallest"), F.max(max_match_size).alias("farthest")
    )
    with_bounds = join_lookup(
        prefixes,
        bounds.where(col("smallest") <= col("farthest")),
        "shingle",
        "inner",
        "node",
    )
    candidates = with_bounds.where(
        (max_match_size >= col("smallest")) & (size <= col("farthest"))
    )
    block_keys = (
        candidates.groupBy("shingle")
        .agg(when(has_multiple_values("component"), F.min("node")).alias("arena"))
        .dropna()
    )
    assigned = join_lookup(candidates, block_keys, "shingle", "inner", "node")
    return assigned.groupBy("arena", *nodes.columns).agg(
        bool_or(max_match_size >= size).alias("hosts")
    )


def has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that is true if the column has more than one distinct value."""
    return F.min(column) != F.max(column)


def _explode_shingles(nodes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    return join_lookup(shingle_sets, nodes, "node", "inner", "node").select(
        *nodes.columns, explode("shingles").alias("shingle")
    )


def _filter_by_shared_shingles(
    nodes: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop nodes that have too many unique shingles to match any other node.

    This prunes most nodes using only aggregation, with no join back to the exploded shingles.
    """
    shingle_owners = (
        _explode_shingles(nodes, shingle_sets)
        .groupBy("shingle")
        .agg(when(count("*") == 1, F.min("node")).alias("node"))
    )
    shared_count = col("n_shingles") - zeroifnull("count")
    with_unique_counts = nodes.join(
        shingle_owners.dropna().groupBy("node").count(), "node", "left"
    )
    return with_unique_counts.where(
        minhash.linked(shared_count, shared_count + col("n_shingles"))
    ).select(*nodes.columns)


def _compute_prefixes(shingles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's prefix shingles with their ``reach``, the maximum size of a matching set.

    Shingles found in only one component rank as the rarest. They take up prefix positions but need not be emitted.
    """
    frequencies = (
        shingles.groupBy("shingle")
        .agg(when(has_multiple_values("component"), count("*")).alias("holders"))
        .dropna()
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    shared_shingles = join_lookup(shingles, frequencies, "shingle", "inner", "node")
    max_overlap = col("rest").cast("long")
    size = col("n_shingles")
    prefixes = shared_shingles.withColumn(
        "rest", row_number().over(frequency_window)
    ).where(minhash.linked(max_overlap, max_overlap + size))
    max_match_size = (
        floor(max_overlap * (100 + minhash.percent) / minhash.percent) - size
    )
    return prefixes.select(*shingles.columns, max_match_size.alias("reach"))
