"""Lloyd's k-means on integer vectors, sharded by dimension.

Vectors are stored as tiles, each holding one shard's columns for one block of rows. A task processes tiles from a
single shard and needs only that shard's slice of the centroids. Each iteration:

1. computes exact partial squared distances from each tile to its centroid slice;
2. sums the partial distances per block with ``reduceByKey`` and assigns each row to its nearest centroid;
3. joins the cluster labels back to the tiles and recomputes each shard's centroid slice.

The tiles are shuffled only once. All arithmetic uses integers, so results are independent of the partitioning and the
shard width.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat,
    floor,
    forall,
    inline,
    lit,
    sha2,
    transform,
)

from vouchmark.llm.arrays import flatten_list_array
from vouchmark.operators.reshape import create_literal_df
from vouchmark.workspace import materialize, materialize_with_count

# Limits the size of the centroid matrix, which is broadcast.
MAX_CENTROID_CELLS = 2**24
# Limits the size of a tile and its distance matrix, which bounds task memory.
TILE_CELLS = 2**18

_TILES_PER_TASK = 64
_TILE_SCHEMA = "block long, shard int, item_bytes int, cells binary, ids array<long>"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"
# A prime larger than any partition ID. Using it as the stride keeps block IDs unique and evenly spread across tasks.
_BLOCK_STEP = 2**31 - 1


class ClusteringResult(NamedTuple):
    """``centroids`` has one row per cluster. ``assigned`` has ``vec_id``, ``cluster`` and the squared ``distance``."""

    centroids: np.ndarray
    assigned: DataFrame


def quantize(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped.
    """
    embedding = col("embedding").cast("array<double>")
    is_valid = (array_size(embedding) == dimensions) & forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    vector = transform(embedding, lambda x: floor(x * scale))
    return embeddings.where(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    iterations: int,
    seed: int = 1,
    shard_width: int = 16,
) -> ClusteringResult:
    """Run k-means on the ``vec_id, vector`` rows from ``quantize`` and assign each row to its final centroid.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; null IDs sort last, and
    duplicate IDs are ordered by vector. Distance ties go to the first centroid. Means are rounded down, and an empty
    cluster keeps its previous centroid. Duplicate rows are each counted and returned, and other columns are ignored.
    Having fewer vectors than ``clusters`` yields fewer clusters, and empty input yields no rows. The job fails if
    components are large enough that a distance could overflow 64 bits.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "vector")
    centroids = _init_centroids(vectors, clusters, seed)
    if not centroids.size:
        return ClusteringResult(
            centroids, create_literal_df(spark, [], _ASSIGNMENT_SCHEMA)
        )
    matrix = _TiledMatrix(vectors, centroids.shape, shard_width)
    slices = [
        spark.sparkContext.broadcast(centroids[:, columns]) for columns in matrix.shards
    ]
    for _ in range(iterations):
        updated_slices = matrix.averaged(slices)
        for stale_broadcast in slices:
            stale_broadcast.destroy()
        slices = [spark.sparkContext.broadcast(part) for part in updated_slices]
    return ClusteringResult(
        np.hstack([part.value for part in slices]), materialize(matrix.assigned(slices))
    )


def _init_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    if (row := vectors.first()) and clusters * len(row.vector) > MAX_CENTROID_CELLS:
        raise ValueError(
            f"The centroids can have at most {MAX_CENTROID_CELLS} components in all."
        )
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample_df = vectors.orderBy(sort_key.asc_nulls_last(), "vector").limit(clusters)
    return np.array([row.vector for row in sample_df.collect()], np.int64)


class _TiledMatrix:
    """Tiles keyed by ``block * num_shards + shard``. Partitions number a multiple of the shards, so each holds one shard."""

    def __init__(
        self, vectors: DataFrame, shape: tuple[int, int], shard_width: int
    ) -> None:
        clusters, dimensions = shape
        self.shards = shards = [
            range(dimensions)[start : start + shard_width]
            for start in range(0, dimensions, shard_width)
        ]
        rows_per_block = max(1, TILE_CELLS // max(clusters, shard_width))
        # Materialize the tiles so that a retried task sees the same rows in each block.
        tiles_df, num_tiles = materialize_with_count(
            vectors.mapInArrow(
                lambda batches: _tiles(batches, shards, rows_per_block), _TILE_SCHEMA
            )
        )
        num_tasks = max(
            num_tiles / _TILES_PER_TASK,
            min(num_tiles, vectors.sparkSession.sparkContext.defaultParallelism),
        )
        self._spark = vectors.sparkSession
        self._tasks_per_shard = math.ceil(num_tasks / len(shards))

        def to_keyed_tile(tile: tuple) -> tuple[int, np.ndarray]:
            block_id, shard, item_bytes, cells = tile
            return block_id * len(shards) + shard, np.frombuffer(
                cells, f"<i{item_bytes}"
            ).reshape(-1, len(shards[shard]))

        self._ids = (
            tiles_df.where(col("shard") == 0).select("block", "ids").rdd.map(tuple)
        )
        self._tiles = (
            tiles_df.drop("ids")
            .rdd.map(to_keyed_tile)
            .partitionBy(self._tasks_per_shard * len(shards))
        )

    def averaged(self, slices: Sequence[Broadcast]) -> list[np.ndarray]:
        """Run one iteration and return the updated centroid slices."""
        num_shards = len(slices)
        num_partitions = self._tiles.getNumPartitions()

        def replicate_labels(block: tuple) -> list[tuple[int, np.ndarray]]:
            block_id, (labels, _) = block
            return [
                (block_id * num_shards + shard, labels) for shard in range(num_shards)
            ]

        def compute_partial_totals(tile: tuple) -> tuple[int, np.ndarray]:
            key, (cells, labels) = tile
            return key % num_shards, _sums_and_counts(
                cells, labels, len(slices[key % num_shards].value)
            )

        labels_rdd = (
            self._nearest(slices).flatMap(replicate_labels).partitionBy(num_partitions)
        )
        totals_rdd = (
            self._tiles.join(labels_rdd, num_partitions)
            .map(compute_partial_totals)
            .reduceByKey(np.add, num_shards)
        )
        updated_slices = totals_rdd.map(
            lambda kv: (kv[0], _update_centroids(kv[1], slices[kv[0]].value))
        ).collectAsMap()
        return [updated_slices[shard] for shard in range(num_shards)]

    def assigned(self, slices: Sequence[Broadcast]) -> DataFrame:
        blocks_rdd = self._ids.join(
            self._nearest(slices), self._tasks_per_shard
        ).values()
        lists_rdd = blocks_rdd.map(
            lambda block: (block[0], *(column.tolist() for column in block[1]))
        )
        schema = "vec_id array<long>, cluster array<int>, distance array<long>"
        blocks_df = self._spark.createDataFrame(lists_rdd, schema, verifySchema=False)
        return blocks_df.select(inline(arrays_zip(*blocks_df.columns)))

    def _nearest(self, slices: Sequence[Broadcast]) -> RDD:
        """Return each row's nearest centroid and squared distance, keyed by block ID."""

        def compute_partial_distances(
            tile: tuple[int, np.ndarray],
        ) -> tuple[int, np.ndarray]:
            block_id, shard = divmod(tile[0], len(slices))
            return block_id, _downcast_ints(
                _squared_distances(tile[1].astype(np.int64), slices[shard].value)
            )

        distances_rdd = self._tiles.map(compute_partial_distances).reduceByKey(
            lambda a, b: np.add(a, b, dtype=np.int64), self._tasks_per_shard
        )
        return distances_rdd.mapValues(
            lambda distances: (
                _downcast_ints(distances.argmin(axis=1)),
                _downcast_ints(distances.min(axis=1)),
            )
        )


def _tiles(
    batches: Iterator[pa.RecordBatch], shards: Sequence[range], rows_per_block: int
) -> Iterator[pa.RecordBatch]:
    dimensions = shards[-1].stop
    block_ids = count(TaskContext.get().partitionId(), _BLOCK_STEP)
    max_component = math.isqrt((2**63 - 1) // dimensions) // 2
    for block in (
        batch[start : start + rows_per_block]
        for batch in batches
        for start in range(0, len(batch), rows_per_block)
    ):
        cells, block_id = flatten_list_array(block["vector"])[0].reshape(
            len(block), dimensions
        ), next(block_ids)
        if cells.min() < -max_component or cells.max() > max_component:
            raise OverflowError(
                f"Distances are exact only for components up to {max_component}. Use a smaller scale."
            )
        tiles = [_downcast_ints(cells[:, columns]) for columns in shards]
        yield pa.record_batch(
            {
                "block": [block_id] * len(shards),
                "shard": np.arange(len(shards), dtype=np.int32),
                "item_bytes": np.array([tile.itemsize for tile in tiles], np.int32),
                "cells": [tile.tobytes() for tile in tiles],
                "ids": pa.ListArray.from_arrays(
                    [0, *[len(block)] * len(shards)], block["vec_id"]
                ),
            }
        )


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer type that can hold the values."""
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -1 - int(values.max())))
    )


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (cells**2).sum(axis=1, keepdims=True)
        - 2 * cells @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _sums_and_counts(
    cells: np.ndarray, labels: np.ndarray, clusters: int
) -> np.ndarray:
    """Return per-cluster sums with the count in the last column, as Python integers to avoid overflow when reduced."""
    sums = np.zeros((clusters, cells.shape[1]), np.int64)
    np.add.at(sums, labels, cells.astype(np.int64))
    return np.column_stack([sums, np.bincount(labels, minlength=clusters)]).astype(
        object
    )


def _update_centroids(totals: np.ndarray, before: np.ndarray) -> np.ndarray:
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), before).astype(np.int64)
