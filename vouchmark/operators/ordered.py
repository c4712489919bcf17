"""Running totals, ranks and neighbouring values that scale to groups of any size.

A window function processes a whole group in one task. This module range-partitions the sorted rows into *slices* of
about equal size, so a skewed group spans many slices and small groups share one. Each slice is one task, and windows
run within it. The value carried from one slice into the next is computed from the group's per-slice aggregates, of
which there are at most two per slice boundary. The result is exact regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from vouchmark.operators.reduce import first_present, last_present
from vouchmark.workspace import LoopState

# Limits the size of the broadcast per-slice aggregates.
MAX_SLICES = 65_536

# Helper columns: a row's slice ID, its position within the slice, and its group key as a single non-null value.
_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class Running:
    """A running aggregate over the preceding rows of a group or, if ``backward``, the following rows.

    ``fold`` is the window aggregate, ``total`` aggregates a whole slice given the row order, and ``merge``
    combines the value carried into a slice with the value computed within it.
    """

    value: Column
    fold: Callable[[Column], Column]
    total: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False


def sum_before(value: Column) -> Running:
    """Sum the preceding rows, giving 0 for the first row."""
    return Running(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def sum_after(value: Column) -> Running:
    """Sum the following rows, giving 0 for the last row."""
    return replace(sum_before(value), backward=True)


def count_before() -> Running:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> Running:
    """Take the maximum value of the preceding rows."""
    return Running(value, F.max, lambda v, _: F.max(v), greatest)


def last_before(value: Column) -> Running:
    """Take the last non-null value of the preceding rows."""
    return Running(value, _nearest, last_present, _coalesce_with_carry)


def first_after(value: Column) -> Running:
    """Take the first non-null value of the following rows."""
    return Running(value, _nearest, first_present, _coalesce_with_carry, backward=True)


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` (a single group if empty) and sorted by ``order``, ascending with nulls first.

    Ties in ``order`` are broken arbitrarily. Scans can be chained, with filters and new columns in between, and
    all share one shuffle.
    """

    keys: Sequence[str]
    sliced: DataFrame
    slices: int
    cut_groups: DataFrame
    shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
    ) -> OrderedRows:
        """Sort the rows and materialize them with their slice IDs. By default Spark chooses the number of slices."""
        if (
            slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ) > MAX_SLICES:
            slices = MAX_SLICES
        sorted_df = df.repartitionByRange(
            *filter(None, [slices]), *keys, *order
        ).sortWithinPartitions(*keys, *order)
        # The lower 33 bits of monotonically_increasing_id are the row's index within its partition.
        indexed_df = sorted_df.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                _POSITION_COLUMN: monotonically_increasing_id() % 2**33,
            }
        )
        is_slice_start = col(_POSITION_COLUMN) == 0
        materialized_df, non_empty_slices = LoopState().save(indexed_df, is_slice_start)
        return cls(
            keys,
            materialized_df,
            max(non_empty_slices, 1),
            materialized_df.where(is_slice_start).select(
                _group(keys).alias(_GROUP_COLUMN)
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows as a plain DataFrame, without helper columns."""
        return self.sliced.drop(_SLICE_COLUMN, _POSITION_COLUMN)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows. Later scans see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> OrderedRows:
        """Add columns for later scans to use."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, **measures: Running) -> OrderedRows:
        """Add one column per running measure."""
        in_slice_columns, merged_columns = {}, {}
        for name, measure in measures.items():
            window = _preceding_rows_window(
                [_SLICE_COLUMN, *self.keys], _POSITION_COLUMN, measure.backward
            )
            in_slice_columns[f"_inside_{name}"] = measure.fold(measure.value).over(
                window
            )
            merged_columns[name] = measure.merge(
                col(f"_carried_{name}"), col(f"_inside_{name}")
            )
        partitioned_df = (
            self.sliced
            if self.shuffled
            else self.sliced.repartitionById(self.slices, _SLICE_COLUMN)
        )
        carry_df = broadcast(self._carried(measures))
        join_key = struct(_group(self.keys).alias(_GROUP_COLUMN), _SLICE_COLUMN)
        joined_df = partitioned_df.withColumns(in_slice_columns).join(
            carry_df, join_key == col("_into"), "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumns(merged_columns).drop(
                *in_slice_columns, *carry_df.columns
            ),
            shuffled=True,
        )

    def _carried(self, measures: dict[str, Running]) -> DataFrame:
        """Compute per-slice carry-in values for each group that starts a slice. Only aggregates are shuffled."""
        slice_totals, carry_columns = [], []
        for name, measure in measures.items():
            window = _preceding_rows_window(
                [_GROUP_COLUMN], _SLICE_COLUMN, measure.backward
            )
            slice_totals.append(
                measure.total(measure.value, col(_POSITION_COLUMN)).alias(
                    f"_total_{name}"
                )
            )
            carry_columns.append(
                measure.fold(col(f"_total_{name}"))
                .over(window)
                .alias(f"_carried_{name}")
            )
        return (
            self.sliced.join(
                broadcast(self.cut_groups),
                _group(self.keys) == col(_GROUP_COLUMN),
                "left_semi",
            )
            .groupBy(_group(self.keys).alias(_GROUP_COLUMN), _SLICE_COLUMN)
            .agg(*slice_totals)
            .select(struct(_GROUP_COLUMN, _SLICE_COLUMN).alias("_into"), *carry_columns)
        )


def add_running_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Running
) -> DataFrame:
    """Add running measures as columns, in a single scan."""
    return OrderedRows.of(df, keys, order).scan(**measures).rows


def add_sequential_id(
    df: DataFrame,
    id_column: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``, per group if ``keys`` are given."""
    if keys:
        return add_running_measures(
            df, keys, order, **{id_column: count_before()}
        ).withColumn(id_column, col(id_column) + start)
    # With a single group, the ID is the slice offset plus the row's position, so no window over the rows is needed.
    sliced_df = OrderedRows.of(df, keys, order).sliced
    slice_offset = zeroifnull(
        F.sum("count").over(
            _preceding_rows_window([_GROUP_COLUMN], _SLICE_COLUMN, backward=False)
        )
    )
    slice_sizes_df = sliced_df.groupBy(_SLICE_COLUMN).agg(
        count("*").alias("count"), F.min(_POSITION_COLUMN).alias(_GROUP_COLUMN)
    )
    with_offsets_df = sliced_df.join(
        broadcast(slice_sizes_df.select(_SLICE_COLUMN, slice_offset.alias("_before"))),
        _SLICE_COLUMN,
    )
    return with_offsets_df.withColumn(
        id_column, col("_before") + col(_POSITION_COLUMN) + start
    ).drop(_SLICE_COLUMN, _POSITION_COLUMN, "_before")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    No slicing is needed, because Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def _group(keys: Sequence[str]) -> Column:
    """Build the group key. Without keys, use an always-true expression, since Spark can't hash-join on a literal."""
    return struct(*keys) if keys else col(_SLICE_COLUMN) >= 0


def _preceding_rows_window(
    partition_columns: Sequence[str], order: str, backward: bool
) -> WindowSpec:
    window = Window.partitionBy(*partition_columns).orderBy(
        desc(order) if backward else order
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _nearest(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _coalesce_with_carry(carried: Column, inside: Column) -> Column:
    return coalesce(inside, carried)
