"""Partition documents into size-balanced shards, using the leaves of a k-d tree over their metadata.

Each node is split along its widest dimension so that the bytes on each side are proportional to that side's leaf
count; for equal leaf counts this is the weighted median. Each shard therefore covers a bounding box in metadata space,
and a reader filtering on language or source can skip most shards. All nodes of a level are split together using an
exact running sum over range partitions. Only metadata is shuffled, and only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from vouchmark.llm.corpus import join_lookup, row_key
from vouchmark.operators.joins import salted_join
from vouchmark.operators.ordered import (
    add_running_measures,
    add_sequential_id,
    sum_before,
)
from vouchmark.operators.reshape import explode_records
from vouchmark.workspace import LoopState, materialize

# Limits the size of the node statistics broadcast at each tree level.
MAX_SHARDS = 2**20


def assign_shards(
    docs: DataFrame,
    target_bytes: int = 2**30,
    shards: int | None = None,
    dimensions: Sequence[str] = ("lang", "source", "size"),
) -> DataFrame:
    """Drop ``text`` and add its ``size`` (UTF-8 bytes plus 1), a ``shard`` and a consecutive ``slot`` within the shard.

    Nodes are split until the leaves hold about ``target_bytes``, or until there are ``shards`` leaves. Identical texts
    stay on the same side of every split, whatever their count, as long as they fit in one shard. A single text is never
    split, null text is treated as empty, null metadata sorts first, and ties are broken by hash. Duplicate rows each
    get their own slot, existing columns with these three names are overwritten, and empty input gives empty output.
    Some shards may be empty if there are too few texts.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    sized_df = docs.drop("shard", "slot").withColumn(
        "size", length(text).cast("long") + 1
    )
    metadata = struct(
        *(
            sized_df[f"`{name.replace('`', '``')}`"]
            for name in sized_df.columns
            if name != "text"
        )
    )
    point = struct(
        *(col(name).alias(f"x{axis}") for axis, name in enumerate(dimensions))
    )
    rows = materialize(
        sized_df.select(
            metadata.alias("row"),
            point.alias("point"),
            xxhash64(text).alias("text_hash"),
        )
    )

    total_bytes = rows.agg(zeroifnull(F.sum("row.size"))).first()[0]
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    if shards > MAX_SHARDS:
        raise ValueError(
            f"{shards} shards are more than the {MAX_SHARDS} that are supported."
        )
    groups = rows.groupBy("text_hash").agg(
        F.max("row.size").alias("size"),
        count("*").alias("copies"),
        F.min("point").alias("point"),
    )
    leaves = _build_shard_tree(
        groups.select("text_hash", "size", "copies", "point.*"),
        shards,
        total_bytes / shards,
    )
    sharded_df = _assign_leaf_shards(
        rows.select("row", "row.doc_id", "text_hash"), leaves, total_bytes / shards
    )
    numbered_df = add_sequential_id(
        sharded_df, "slot", ["doc_id", "text_hash"], keys=["shard"], start=0
    )
    return numbered_df.select("row.*", "shard", "slot")


def write_shards(
    docs: DataFrame, folder: str, target_bytes: int = 2**30, shards: int | None = None
) -> None:
    """Write the documents as Parquet to a new folder, partitioned into ``shard=<n>`` by ``assign_shards``.

    Each row is written exactly once with all its columns, regardless of column names, nulls or text length; only an
    existing ``shard`` column is overwritten. Rows with the same id and text all go to the lowest of their shards. Empty
    input produces an empty folder.
    """
    keyed_df = docs.drop("shard").select(struct("*").alias("document"), row_key())
    assignments = assign_shards(
        docs.select("doc_id", "text", "lang", "source", row_key()), target_bytes, shards
    )
    sharded_df = join_lookup(
        keyed_df,
        assignments.groupBy("row").agg(F.min("shard").alias("shard")),
        "row",
        "inner",
        "row",
    )
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "row")
    sorted_df.select("document.*", "shard").write.partitionBy("shard").parquet(folder)


def _build_shard_tree(groups: DataFrame, shards: int, shard_bytes: float) -> DataFrame:
    """Assign a ``shard`` to each group of identical texts, or to each range of ``copies`` starting at ``first_copy``.

    During construction, a node is identified by its first ``shard`` and the number of ``leaves`` below it.
    """
    axes, state = groups.columns[3:], LoopState()
    root_cols = {
        "first_copy": lit(0).cast("long"),
        "shard": lit(0),
        "leaves": lit(shards),
    }
    groups, _ = state.save(groups.withColumns(root_cols))
    extents = [_axis_extent(groups, axis) for axis in axes]
    widths = [
        extent / (root_extent or 1)
        for extent, root_extent in zip(extents, groups.agg(*extents).first())
    ]
    widest_axis = array_position(array(*widths), array_max(array(*widths))) - 1
    left_bytes = (
        F.sum(_group_bytes()) / F.max("leaves") * shiftright(F.max("leaves"), 1)
    )
    sort_keys = {
        f"along_{axis}": when(col("widest") == i, col(axis))
        for i, axis in enumerate(axes)
    }
    for _ in range((shards - 1).bit_length()):
        node_stats = groups.groupBy("shard").agg(
            left_bytes.alias("left_bytes"), widest_axis.alias("widest")
        )
        keyed_df = groups.join(broadcast(node_stats), "shard").withColumns(sort_keys)
        cumulative_df = add_running_measures(
            keyed_df,
            ["shard"],
            [*sort_keys, *axes, "text_hash"],
            before=sum_before(_group_bytes()),
        )
        groups, _ = state.save(
            _split_at_median(cumulative_df, shard_bytes).select(*groups.columns)
        )
    return groups


def _split_at_median(groups: DataFrame, shard_bytes: float) -> DataFrame:
    """Split each node, keeping the median group whole on the left and moving preceding groups right to compensate."""
    fits_in_shard = _group_bytes() <= shard_bytes
    remaining_bytes = col("left_bytes") - col("before")
    copies = col("copies")
    is_median = (
        fits_in_shard & (remaining_bytes > 0) & (remaining_bytes <= _group_bytes())
    )
    medians = groups.where(is_median).select(
        "shard", _group_bytes().alias("median_weight")
    )
    remaining_bytes -= zeroifnull("median_weight")
    fitting_copies = least(
        greatest(floor(remaining_bytes / col("size") + 0.5), lit(0)), copies
    )
    left_copies = (
        when(~fits_in_shard, fitting_copies)
        .when(is_median | (remaining_bytes > _group_bytes() / 2), copies)
        .otherwise(0)
    )
    first_copy = col("first_copy")
    shard = col("shard")
    leaves = col("leaves")
    left_leaves = shiftright("leaves", 1)
    left = (first_copy, left_copies, shard, left_leaves)
    right = (
        first_copy + left_copies,
        copies - left_copies,
        shard + left_leaves,
        leaves - left_leaves,
    )
    field_names = ("first_copy", "copies", "shard", "leaves")
    children = explode_records(dict(zip(field_names, child)) for child in (left, right))
    split_df = groups.join(broadcast(medians), "shard", "left").select(
        *groups.drop(*field_names).columns, children
    )
    return split_df.where(copies > 0)


def _assign_leaf_shards(
    rows: DataFrame, leaves: DataFrame, shard_bytes: float
) -> DataFrame:
    """Add each row's ``shard``. Rows of split groups (fewer groups than shards) are numbered and range-joined."""
    split_hashes = broadcast(leaves.where(col("first_copy") > 0).select("text_hash"))
    unsplit_shards = leaves.join(split_hashes, "text_hash", "left_anti").select(
        "text_hash", "shard"
    )
    numbered_df = add_sequential_id(
        rows.join(split_hashes, "text_hash", "left_semi"),
        "copy",
        ["doc_id"],
        ["text_hash"],
        start=0,
    )

    def range_bucket(copy_index: Column, size_col: str) -> Column:
        return floor(copy_index * col(size_col) / shard_bytes)

    first_copy = col("first_copy")
    last_copy = col("first_copy") + col("copies") - 1
    copy_ranges = leaves.join(split_hashes, "text_hash", "left_semi")
    copy_ranges = copy_ranges.withColumn(
        "stretch",
        explode(
            sequence(range_bucket(first_copy, "size"), range_bucket(last_copy, "size"))
        ),
    )
    bucketed_df = numbered_df.withColumn(
        "stretch", range_bucket(col("copy"), "row.size")
    )
    split_rows = bucketed_df.join(
        broadcast(copy_ranges), ["text_hash", "stretch"]
    ).where(col("copy").between(first_copy, last_copy))
    return salted_join(
        rows, unsplit_shards, "text_hash", "inner", "doc_id"
    ).unionByName(split_rows.select(*rows.columns, "shard"))


def _group_bytes() -> Column:
    return col("size") * col("copies")


def _axis_extent(groups: DataFrame, axis: str) -> Column:
    """Return a node's extent along an axis: the range for numeric types, otherwise the distinct count minus one."""
    if isinstance(groups.schema[axis].dataType, NumericType):
        return zeroifnull(F.max(axis).cast("double") - F.min(axis).cast("double"))
    return count_distinct(xxhash64(axis)) - 1
