"""Trailing window counts and nearest-time joins, computed with one ordered scan instead of a range join.

The cost is that of a sort, however skewed the rows are by key and time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from vouchmark.functions.numbers import is_true
from vouchmark.operators.ordered import (
    first_after,
    last_before,
    add_running_measures,
    sum_before,
)
from vouchmark.operators.reshape import explode_records


def count_trailing_events(
    events_df: DataFrame, key: str, time_column: str, window_duration: timedelta
) -> DataFrame:
    """Return the count (``events``) and earliest time (``first``) of events in the trailing window per key and time.

    Both bounds are inclusive. Each timestamp emits markers at the start and end of its window, and the count is
    the difference between the running counts at the two markers.
    """
    counts_df = events_df.groupBy(key, time_column).count()
    markers_df = counts_df.select(
        key,
        time_column,
        explode_records(
            [
                {"at": col(time_column) - window_duration, "closes": False, "count": 0},
                {"at": col(time_column), "closes": True, "count": col("count")},
            ]
        ),
    )
    is_window_end = col("closes")
    event_count = col("count")
    scanned_df = add_running_measures(
        markers_df,
        [key],
        ["at", "closes"],
        earlier=sum_before(event_count),
        following=first_after(when(is_window_end, col("at"))),
    )
    running_count = col("earlier") + event_count
    return scanned_df.groupBy(key, time_column).agg(
        (F.max(running_count) - F.min(running_count)).alias("events"),
        F.min(when(~is_window_end, col("following"))).alias("first"),
    )


def nearest_join(
    df: DataFrame,
    candidates_df: DataFrame,
    key: str,
    time_column: str,
    id_column: str,
    value_column: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``nearest``, a struct with the time and value of the same-key candidate that is closest in time.

    Ties go to the later candidate, then to the lowest value. ``nearest`` is null if the row's key or time is
    null, or if no candidate is within the tolerance.
    """
    deduped_candidates_df = (
        candidates_df.dropna(subset=[key, time_column])
        .groupBy(key, time_column)
        .agg(
            struct(time_column, F.min(value_column).alias(value_column)).alias("offer")
        )
    )
    timeline_df = df.unionByName(deduped_candidates_df, allowMissingColumns=True)
    candidate = col("offer")
    prev_candidate = col("before")
    next_candidate = col("after")
    scanned_df = add_running_measures(
        timeline_df,
        [key],
        [time_column, id_column],
        before=last_before(candidate),
        after=first_after(candidate),
    )
    gap_to_next = next_candidate[time_column] - col(time_column)
    gap_to_prev = col(time_column) - prev_candidate[time_column]
    nearest = when(
        (gap_to_next <= tolerance) & ~is_true(gap_to_prev < gap_to_next), next_candidate
    ).when(gap_to_prev <= tolerance, prev_candidate)
    return scanned_df.where(candidate.isNull()).select(
        *df.columns, nearest.alias("nearest")
    )
