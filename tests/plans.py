"""Helpers for capturing a job's physical plans, including intermediate writes, and its per-task shuffle metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_recorded_plans: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block. Each thread captures its own plans."""
    token = _recorded_plans.set([])
    try:
        yield _recorded_plans.get()
    finally:
        _recorded_plans.reset(token)


@contextmanager
def watching_writers() -> Iterator[None]:
    """Patch ``DataFrameWriter`` so that ``written_plans`` can capture plans. Enter once per test session."""
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        if (plans := _recorded_plans.get()) is not None:
            plans.append(get_executed_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield


@contextmanager
def shuffle_reads(spark: SparkSession) -> Iterator[list[list[int]]]:
    """Collect the number of shuffle records read by each task, for every stage run inside the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    reads_per_stage = []
    sc.addJobTag(job_tag)
    try:
        yield reads_per_stage
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        reads_per_stage.append(
            [
                task.get().shuffleReadMetrics().recordsRead()
                for task in metrics
                if task.isDefined()
            ]
        )
