import hashlib
import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows
from tests.rows import create_df
from vouchmark.llm import clustering
from vouchmark.llm.clustering import cluster_vectors, quantize
from vouchmark.llm.jobs import embedding_clusters

EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<double>, cluster string, vector string"
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, dimensions, scale, num_clusters, iterations):
    """Run Lloyd's algorithm and return the final centroids and each valid row's id, cluster and squared distance."""
    complete = [
        row for row in rows if len(row[1] or ()) == dimensions and None not in row[1]
    ]
    points = [
        (row[0], [math.floor(scale * x) for x in row[1]])
        for row in complete
        if all(map(math.isfinite, row[1]))
    ]
    sorted_by_hash = sorted(
        points, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in sorted_by_hash[:num_clusters]]

    def find_nearest(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    for _ in range(iterations):
        labels = [find_nearest(vector)[1] for _, vector in points]
        members = [
            [row[1] for row, label in zip(points, labels) if label == n]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(c) // len(vectors) for c in zip(*vectors)] or old
            for vectors, old in zip(members, centroids)
        ]
    return centroids, [
        (vec_id, *find_nearest(vector)[::-1]) for vec_id, vector in points
    ]


def embeddings(spark, rows):
    return create_df(spark, [(*row, "junk", "junk") for row in rows], EMBEDDINGS_SCHEMA)


@pytest.mark.parametrize("shard_width", [2, 7])
def test_edge_case_rows_match_reference_kmeans_for_any_shard_width(
    spark, monkeypatch, shard_width
):
    monkeypatch.setattr(clustering, "TILE_CELLS", 100)
    rng = random.Random(0)
    # Low-cardinality values produce many ties, duplicate initial centroids and empty clusters.
    rows = [
        (n, [rng.choice([-0.3, 0.0, 0.0, 0.0, 0.0, 0.4]) for _ in range(5)])
        for n in range(300)
    ]
    rows += [
        rows[3],
        (None, [9.0] * 5),
        (4, [1e6, -1e6, 0.0, 3.0, 0.1]),
        (400, None),
        (401, []),
        (402, [0.1] * 6),
    ]
    rows += [
        (403 + n, [0.0] * 4 + [invalid])
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    actual = cluster_vectors(
        quantize(embeddings(spark, rows).repartition(3), 5, 8),
        12,
        3,
        shard_width=shard_width,
    )
    centroids, assignments = reference_kmeans(rows, 5, 8, 12, 3)
    assert actual.centroids.tolist() == centroids
    assert_same_rows(actual.assigned.collect(), assignments)


def test_single_vector_empty_input_and_overflow(spark):
    def assign_clusters(rows):
        return cluster_vectors(
            quantize(embeddings(spark, rows), 1, 1), 16, 1
        ).assigned.collect()

    assert assign_clusters([(7, [2.5])]) == [(7, 0, 0)]
    assert assign_clusters([]) == assign_clusters([(1, None)]) == []
    with pytest.raises(PythonException, match="smaller scale"):
        assign_clusters([(1, [1e30])])


def test_sample_embeddings_match_reference_kmeans(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{medium_dir}/embeddings.parquet").to_pylist()
    ]
    centroids, assignments = reference_kmeans(rows, 64, 64, 16, 3)
    inertias = sum(
        (Counter({cluster: distance}) for _, cluster, distance in assignments),
        Counter(),
    )
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], inertias.total(), digests[row[1]])
        for row in assignments
    ]
    assert_same_rows(embedding_clusters(spark, medium_dir).collect(), expected)
