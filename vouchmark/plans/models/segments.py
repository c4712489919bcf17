"""Behavioural segmentation of referrers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from vouchmark.plans.insights.referrers import build_scorecards
from vouchmark.plans.models.classifier import collapse_to_weighted_rows
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import run_concurrently, materialize_with_count


def referrer_segments(
    spark: SparkSession, source: Source, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Cluster referrers by volume, success rate, invalid rate and rewards, for targeting campaigns and audits.

    The four features are standardized and clustered with k-means. Segments are numbered by ascending volume.
    """
    features = {
        "volume_z": log("referrals"),
        "success_z": col("successful") / col("referrals"),
        "invalid_z": col("invalid_rate"),
        "reward_z": log1p("reward_days"),
    }
    scorecards = build_scorecards(Tables(spark, source))
    referrers, referrer_count = materialize_with_count(
        scorecards.withColumns(features).select("referrer_id", *features)
    )
    if not referrer_count:
        return referrers.withColumn("segment", lit(0))
    z_scores = _compute_z_scores(referrers, list(features))
    # Use the unscaled features for a deterministic row layout: a z-score's last digit depends on summation order.
    weighted_rows = collapse_to_weighted_rows(referrers, list(features))
    points = weighted_rows.select(
        array_to_vector(array(*z_scores.values())).alias("features"), "weight"
    )
    distances = [
        struct(
            sum((col(name) - coord) ** 2 for name, coord in zip(features, centroid)),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(
            _fit_best_centroids(points, segments, starts)
        )
    ]
    return referrers.withColumns(z_scores).withColumn(
        "segment", array_min(array(*distances))["segment"]
    )


def _compute_z_scores(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    moments = df.agg(*(array(avg(name), stddev_pop(name)) for name in columns)).first()
    return {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, moments)
    }


def _fit_best_centroids(
    points: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, since a single run can converge to a poor local optimum."""

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", maxIter=100, tol=1e-3
        ).fit(points)
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    points.persist()
    try:
        return min(run_concurrently(points.sparkSession, fit_kmeans, range(num_runs)))[
            1
        ]
    finally:
        points.unpersist()
