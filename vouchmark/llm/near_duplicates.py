"""Near-duplicate document detection with b-bit MinHash and LSH.

Documents with the same shingle set form one *node*, and nodes that share an LSH band key fall in one *bucket*. Buckets
can be heavily skewed, so their pairs are never enumerated:

1. Compare each node with the smallest set in each of its buckets, and verify the top candidate pairs. This connects
   nearly all components at linear cost.
2. Apply the exact filters in ``prefix_filter`` to the nodes of buckets that still span several components. This prunes
   buckets of unrelated documents that only share boilerplate or a template.
3. Compare the remaining nodes across components in ``tiles``, which finds every edge that step 1 missed.

Each comparison filters on the packed signatures first, then verifies candidate pairs on the full shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    size,
    sort_array,
    struct,
    when,
)

from vouchmark.llm.arrays import to_list_array
from vouchmark.llm.corpus import (
    with_text_columns,
    join_lookup,
    join_materialized_lookup,
    filter_by_row_key,
    row_key,
)
from vouchmark.llm.linked_groups import find_connected_components
from vouchmark.llm.minhash import MinHash, compute_shingle_sets
from vouchmark.llm.prefix_filter import has_multiple_values, find_candidate_blocks
from vouchmark.llm.tiles import deal_hands, find_edges_in_tiles, plan_tiles
from vouchmark.operators.joins import salted_join
from vouchmark.workspace import materialize, materialize_with_count

# Candidate pairs verified per node in step 1. This shifts work between the steps and does not affect the result.
_FIRST_TRIES = 2


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's own
    id. A text that is null or has no words has an empty shingle set and matches nothing. Duplicate rows each produce an
    output row, and null ids sort last. Other columns are ignored, and empty input returns no rows. Texts are never
    truncated. Shingles and sets are identified by 64-bit hashes.
    """
    return _assign_groups(docs, minhash).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. On a tie, only one row is kept."""
    key_counts = _assign_groups(docs, minhash).groupBy("row", "chosen").count()
    duplicate_keys = materialize(key_counts.where(~col("chosen") | (col("count") > 1)))
    deduplicated = filter_by_row_key(
        docs, duplicate_keys.where("chosen"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_row_key(docs, duplicate_keys, "left_anti").unionByName(
        deduplicated
    )


def _assign_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> tuple:
        shingles, offsets = compute_shingle_sets(texts, minhash.shingle_words)
        return np.diff(offsets), *minhash.sketch(shingles, offsets)

    docs = docs.select("doc_id", "text")
    sketch_schema = (
        "n_shingles long, node long, signature array<long>, bands array<long>"
    )
    sketches = materialize(
        with_text_columns(
            docs.select(row_key(), "text"), compute_sketches, sketch_schema
        ).drop("text")
    )
    components = _find_components(docs, sketches.where(col("n_shingles") > 0), minhash)

    labelled = _with_components(
        sketches.select("row", "n_shingles", "node"), components
    )
    labelled = labelled.withColumn(
        "component", when(col("n_shingles") > 0, col("component"))
    )
    canonical_row = F.min(struct(isnull("row.doc_id"), "row"))["row"]
    groups = (
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(canonical_row.alias("first"), F.count("*").alias("n"))
    )
    joined = join_lookup(
        labelled, groups.where(col("n") > 1), "component", spread_by="row"
    )
    canonical_row = coalesce("first", "row")
    return joined.withColumns(
        {
            "component_id": canonical_row["doc_id"],
            "kept": canonical_row["doc_id"].eqNullSafe(col("row.doc_id")),
            "chosen": canonical_row == col("row"),
        }
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``node, component`` for nodes that match another node."""
    banded = sketches.select(
        "row", "node", "n_shingles", explode("bands").alias("bucket")
    )
    collisions = join_lookup(
        banded,
        _keys_with_multiple_values(banded, "bucket", "node"),
        "bucket",
        "left_semi",
        "row",
    )
    members = materialize(collisions.drop("row").distinct())
    shingle_sets = _load_shingle_sets(
        docs,
        join_lookup(
            sketches, members.select("node").distinct(), "node", "left_semi", "row"
        ),
        minhash,
    )
    components = find_connected_components(
        _links_to_smallest(members, shingle_sets, minhash)
    )

    labelled = materialize(_with_components(members, components))
    unresolved = join_lookup(
        labelled,
        _keys_with_multiple_values(labelled, "bucket", "component"),
        "bucket",
        "left_semi",
        "node",
    )
    blocks = find_candidate_blocks(
        materialize(unresolved.drop("bucket").distinct()), shingle_sets, minhash
    )
    blocks, count = materialize_with_count(blocks)
    if not count:
        return components
    chunks = deal_hands(blocks)
    component_mapping = find_connected_components(
        find_edges_in_tiles(chunks, shingle_sets, minhash)
    )
    nodes = _merge_components(
        labelled.select("node", "component").distinct(), component_mapping
    )
    tiles, count = materialize_with_count(
        plan_tiles(_merge_components(chunks.where(col("hands") > 1), component_mapping))
    )
    if count:
        nodes = _merge_components(
            nodes,
            find_connected_components(
                find_edges_in_tiles(tiles, shingle_sets, minhash)
            ),
        )
    return nodes.where(col("node") != col("component"))


def _merge_components(nodes: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Relabel each node's component using an old-to-new mapping from ``find_connected_components``."""
    joined = join_lookup(
        nodes,
        component_mapping.toDF("component", "merged"),
        "component",
        spread_by="node",
    )
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _keys_with_multiple_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the keys that have more than one distinct value in ``column``."""
    return (
        df.groupBy(key)
        .agg(has_multiple_values(column).alias("differ"))
        .where("differ")
        .select(key)
    )


def _with_components(
    df: DataFrame, components: DataFrame, spread_by: str | None = None
) -> DataFrame:
    joined = join_lookup(df, components, "node", spread_by=spread_by or df.columns[0])
    return joined.withColumn("component", coalesce("component", "node"))


def _load_shingle_sets(
    docs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute ``node, signature, shingles`` from one text per candidate node. Other sets are never materialized."""

    def compute_set_columns(texts: pa.Array) -> tuple:
        shingles, offsets = compute_shingle_sets(texts, minhash.shingle_words)
        return *minhash.sketch(shingles, offsets)[:2], to_list_array(
            shingles.view(np.int64), offsets
        )

    row_keys, node_count = materialize_with_count(
        candidates.groupBy("node").agg(F.min("row").alias("row")).select("row")
    )
    texts = join_materialized_lookup(
        docs.select(row_key(), "text"), row_keys, node_count, "row", "left_semi", "row"
    ).select("text")
    shingled = with_text_columns(
        texts,
        compute_set_columns,
        "node long, signature array<long>, shingles array<long>",
    )
    shingle_sets, set_count = materialize_with_count(shingled.drop("text"))
    # Only exact duplicate rows produce the same set twice, so this shuffle is rarely needed.
    return (
        shingle_sets
        if set_count == node_count
        else materialize(shingle_sets.dropDuplicates(["node"]))
    )


def _likeliest_pairs(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each node's top candidates as ``node, dst``, where ``dst`` is the smallest set in one of its buckets."""
    smallest = members.groupBy("bucket").agg(
        F.min(struct("n_shingles", "node"))["node"].alias("dst")
    )
    pairs = (
        join_lookup(members, smallest, "bucket", "inner", "node")
        .select("node", "dst")
        .where("node != dst")
        .distinct()
    )
    signatures = shingle_sets.select("node", "signature")
    with_dst_signature = salted_join(
        materialize(pairs), signatures.toDF("dst", "other"), "dst", "inner", "node"
    )
    similarity = minhash.estimate(col("signature"), col("other"))
    candidates_by_node = (
        with_dst_signature.join(signatures, "node")
        .where(similarity >= minhash.least_estimate)
        .groupBy("node")
    )
    ranked_dsts = sort_array(collect_list(struct(similarity, "dst")), asc=False)["dst"]
    return candidates_by_node.agg(
        F.slice(ranked_dsts, 1, _FIRST_TRIES).alias("dst")
    ).withColumn("dst", explode("dst"))


def _links_to_smallest(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs, pair_count = materialize_with_count(
        _likeliest_pairs(members, shingle_sets, minhash)
    )
    node_shingles = shingle_sets.select("node", "shingles")
    src_sets = join_materialized_lookup(
        node_shingles, pairs, pair_count, "node", "inner", "node"
    )
    dst_sets = join_materialized_lookup(
        node_shingles.toDF("dst", "other"),
        pairs.select("dst"),
        pair_count,
        "dst",
        "left_semi",
        "dst",
    )
    intersection_size = size(array_intersect("shingles", "other")).cast("long")
    is_match = minhash.linked(
        intersection_size, size("shingles").cast("long") + size("other")
    )
    return (
        salted_join(src_sets, dst_sets, "dst", "inner", "node", pair_count)
        .where(is_match)
        .selectExpr("node AS src", "dst")
    )
