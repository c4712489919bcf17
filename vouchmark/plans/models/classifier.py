"""Train, save and apply a referral classifier, and evaluate it on a time-based holdout set."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, try_divide

from vouchmark.functions.numbers import is_true, total
from vouchmark.operators.ordered import add_running_measures, sum_before
from vouchmark.sources.sinks import publish_csv
from vouchmark.workspace import materialize, materialize_with_count

HOLD_OUT_FROM = "2025-10-01"

_ROWS_PER_PARTITION = 250_000


def is_held_out(utc_timestamp_col: str, hold_out_from: str) -> Column:
    """Return whether a referral is in the holdout set: its timestamp is null, or on or after ``hold_out_from``."""
    return ~is_true(col(utc_timestamp_col) < lit(hold_out_from).cast("timestamp_ntz"))


def collapse_to_weighted_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts as ``weight``.

    An iterative estimator fits the same model on these as on the original rows, at a fraction of the cost per
    iteration. Partitioning and row order depend only on the values, so training is also deterministic.
    """
    weighted_rows, count = materialize_with_count(
        df.groupBy(*columns).agg(F.count("*").cast("double").alias("weight"))
    )
    return weighted_rows.repartition(
        1 + math.ceil(count / _ROWS_PER_PARTITION), *columns
    ).sortWithinPartitions(*columns)


def train_and_score(
    examples: DataFrame, encoder: Transformer, score_col: str, folder: str
) -> DataFrame:
    """Train a logistic regression on the features from ``encoder`` and score the ``referral_id, label, held_out`` rows.

    The model is saved to ``model`` and reloaded for scoring. Holdout evaluation metrics are written to ``quality``.
    """
    examples = materialize(examples)
    train_df = examples.where(~col("held_out") & isnotnull("label"))
    _fit_pipeline(train_df, encoder).write().overwrite().save(f"{folder}/model")
    scored = apply_model(examples, f"{folder}/model", score_col).select(
        "referral_id", "label", "held_out", score_col
    )
    publish_csv(quality(scored.where("held_out"), score_col), f"{folder}/quality")
    return scored


def apply_model(df: DataFrame, model_folder: str, score_col: str) -> DataFrame:
    """Add the positive-class probability predicted by a saved model, rounded to six decimals."""
    scored = PipelineModel.load(model_folder).transform(df)
    return scored.select(
        *df.columns, F.round(vector_to_array("probability")[1], 6).alias(score_col)
    )


def quality(scored: DataFrame, score_col: str) -> DataFrame:
    """Return one row of metrics for the labelled rows: count, positive rate, mean score and exact ROC AUC."""
    label, score = col("label"), col(score_col)
    counts_by_score = scored.groupBy(score).agg(
        count_if(label).alias("yes"), count_if(~label).alias("no")
    )
    positives, negatives = col("yes"), col("no")
    labelled_count = total(positives + negatives)
    return add_running_measures(
        counts_by_score, [], [score_col], lower=sum_before(negatives)
    ).agg(
        labelled_count.alias("labelled"),
        try_divide(F.sum(positives), labelled_count).alias("positive_share"),
        try_divide(F.sum(score * (positives + negatives)), labelled_count).alias(
            "mean_score"
        ),
        try_divide(
            F.sum(positives * (col("lower") + negatives / 2)),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("roc_auc"),
    )


def _fit_pipeline(train_df: DataFrame, encoder: Transformer) -> PipelineModel:
    with_target = train_df.withColumn("target", col("label").cast("double"))
    weighted_rows = collapse_to_weighted_rows(
        with_target, [*encoder.getInputCols(), "target"]
    )
    # One all-zero example per class, with weight 0.5, acts as a weak prior. It keeps the fit defined when labels are scarce.
    prior = train_df.sparkSession.sql(
        "VALUES (0D, 0.5D), (1D, 0.5D) AS prior(target, weight)"
    )
    examples = (
        weighted_rows.unionByName(prior, allowMissingColumns=True)
        .fillna(False)
        .fillna(0)
    )
    regression = LogisticRegression(
        labelCol="target", weightCol="weight", regParam=0.005, tol=1e-5
    )
    return Pipeline(stages=[encoder, regression]).fit(examples)
