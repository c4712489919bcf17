"""Read CSV records from file splits in parallel, even when quoted fields contain line breaks.

Spark divides a file into *splits* at line breaks, so a split cannot tell whether it starts inside a quoted field.
However, any sequence of lines either resets that quote state regardless of its previous value (``fixes``) or carries
it over, and then toggles it some number of times (``turns``). These transitions compose, which allows three steps:

1. a first pass, without parsing fields, aggregates each split into one row with its line count and state transition;
2. a window over these few rows computes each split's first line number and initial quote state;
3. a split that starts inside a field sends the rest of that record to the task where the record started.

Every task then holds complete records. Multi-line records within a split are concatenated as they are read, so only
lines at split boundaries are shuffled, and only once. Counting quotes is not enough, because a quote opens a field
only at the start of that field and is a literal character elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    rtrim,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from vouchmark.functions.csv_fields import ends_inside_quotes
from vouchmark.functions.numbers import is_true
from vouchmark.operators.joins import salted_join
from vouchmark.operators.reshape import explode_records
from vouchmark.session import unless_set
from vouchmark.sources.tables import SourceError
from vouchmark.workspace import materialize, materialize_with_count

Stored = TypeVar("Stored")

MAX_BROADCAST_SPLITS = 1_000_000
# A larger record indicates a stray quote and would crash the task that processes it.
MAX_RECORD_BYTES = 2**29

_SPLIT_KEYS = ["file_name", "split_start"]
# Each block is aggregated into a 64-bit mask with one bit per line.
_LINES_PER_BLOCK = 64


class CsvRecords:
    """CSV records assembled from the output of ``read_text_lines``, which must come directly from the file scan.

    A record is a single line or, with ``multi_line_fields``, continues until its quoted fields are closed. A file that
    ends inside a quoted field, or has a record too large for a task, raises ``SourceError`` before any lines are
    shuffled. The records do not depend on split sizes or boundaries.
    """

    def __init__(self, lines: DataFrame, multi_line_fields: bool = False) -> None:
        self._spark = lines.sparkSession
        self._lines = lines.withColumn("place", monotonically_increasing_id())
        # Splits depend on the core count. Pin them so all passes see the same ones even if executors are added or removed.
        self._splitting = {
            "spark.sql.files.minPartitionNum": str(
                self._spark.sparkContext.defaultParallelism
            )
        }
        with unless_set(self._spark, self._splitting):
            self._splits, self._split_count = materialize_with_count(
                _describe_splits(self._lines, multi_line_fields)
            )
        first_splits_df = self._splits.where(col("split_start") == 0)
        self.headers = first_splits_df.select(
            "file_name", _strip_carriage_returns("first_line").alias("header")
        )
        self._joining_tasks = 0
        if multi_line_fields:
            self._plan_joining()

    def store(
        self, write: Callable[[DataFrame], Stored], files_df: DataFrame | None = None
    ) -> Stored:
        """Pass the records to ``write``, which must materialize everything it needs before returning.

        Each record has ``file_name``, its starting ``line_no``, ``line_text``, and the columns of the matching row in
        ``files_df``, which is derived from ``headers``.
        """
        lines = self._attach(self._lines, self._splits.drop("first_line"), _SPLIT_KEYS)
        lines = lines.withColumn("line_no", col("place") + col("line_shift"))
        if self._joining_tasks:
            multiline_df = self._joined(lines.where("multi_line"))
            lines = multiline_df.unionByName(
                lines.where(~col("multi_line")).select(*multiline_df.columns)
            )
        records_df = lines.select(
            "file_name",
            "line_no",
            _strip_carriage_returns("line_text").alias("line_text"),
        )
        with unless_set(self._spark, self._splitting):
            return write(
                records_df
                if files_df is None
                else self._attach(records_df, files_df, ["file_name"])
            )

    def _joined(self, lines: DataFrame) -> DataFrame:
        if self._split_count > MAX_BROADCAST_SPLITS:
            # The split metadata was too large to broadcast, so the join may have shuffled the lines out of order.
            return _join_lines(lines, self._joining_tasks)
        line_id = col("place")
        is_interior = is_true(line_id <= col("last_ending")) & ~is_true(
            line_id <= col("handed_until")
        )
        return _join_multiline_records(lines.where(is_interior)).unionByName(
            _join_lines(lines.where(~is_interior), self._joining_tasks)
        )

    def _plan_joining(self) -> None:
        unclosed_file, oversized_file, num_tasks, has_multiline_header = (
            self._splits.agg(
                F.min(when(col("unclosed"), col("file_name"))),
                F.min(when(col("open_bytes") > MAX_RECORD_BYTES, col("file_name"))),
                F.max(when(col("multi_line"), col("task") + 1)),
                bool_or(ends_inside_quotes(col("first_line"))),
            ).first()
        )
        if unclosed_file:
            raise SourceError(f"File {unclosed_file} has a quote that is never closed.")
        if oversized_file:
            raise SourceError(
                f"File {oversized_file} has a quote that stays open for more than {MAX_RECORD_BYTES} bytes."
            )
        self._joining_tasks = num_tasks
        if has_multiline_header:
            headers_df = self.store(
                lambda df: materialize(df.where(col("line_no") == 1))
            )
            self.headers = headers_df.select(
                "file_name", col("line_text").alias("header")
            )

    def _attach(
        self, lines: DataFrame, lookup_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        if self._split_count <= MAX_BROADCAST_SPLITS:
            return lines.join(broadcast(lookup_df), keys)
        return (
            lines.join(lookup_df, keys)
            if keys == _SPLIT_KEYS
            else salted_join(lines, lookup_df, keys, "inner", "line_no")
        )


def _describe_splits(lines: DataFrame, multi_line_fields: bool) -> DataFrame:
    """Return per-split metadata, including the offset from ``place`` to line number and each file's ``first_line``."""
    lines = lines.withColumn(
        "first_line", when(col("split_start") == 0, col("line_text"))
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    line_shift = (
        F.sum("lines").over(file_window) - col("lines") + 1 - col("place")
    ).alias("line_shift")
    if not multi_line_fields:
        return (
            lines.groupBy(*_SPLIT_KEYS)
            .agg(*_line_range_aggregates(count("*")))
            .select(*_SPLIT_KEYS, "first_line", line_shift)
        )

    splits_df = _with_quote_state(_aggregate_quote_flags_by_split(lines), file_window)
    splits_df = splits_df.withColumn("split_end", lead("split_start").over(file_window))
    # The upper bits of monotonically_increasing_id hold the partition ID, which identifies the task that read the line.
    task_id = shiftright("place", 33).cast("int")
    last_line_id = col("place") + col("lines") - 1
    has_record_start = ~col("starts_inside") | (col("first_closing") < last_line_id)
    open_since_offset = F.max(when(has_record_start, col("split_end"))).over(
        _preceding_rows_window(file_window)
    )
    return splits_df.select(
        *(*_SPLIT_KEYS, "first_line", "last_ending", line_shift, task_id.alias("task")),
        (col("starts_inside") | col("opens_field")).alias("multi_line"),
        when(col("starts_inside"), coalesce("first_closing", last_line_id)).alias(
            "handed_until"
        ),
        last(when(has_record_start, task_id), ignorenulls=True)
        .over(_preceding_rows_window(file_window))
        .alias("handed_to"),
        (col("split_start") - open_since_offset).alias("open_bytes"),
        (col("ends_inside") & isnull("split_end")).alias("unclosed"),
    )


def _line_range_aggregates(lines: Column) -> list[Column]:
    return [
        lines.alias("lines"),
        F.min("place").alias("place"),
        min_by("first_line", "place").alias("first_line"),
    ]


def _with_quote_flags(lines: DataFrame) -> DataFrame:
    """Flag whether each line resets the quote state (``fixes``), toggles it (``turns``) or ``closes`` an open field."""
    line = col("line_text")
    flags_df = lines.select(
        "*",
        explode_records(
            [
                dict(
                    opens=ends_inside_quotes(line),
                    closes=~ends_inside_quotes(line, True),
                )
            ]
        ),
    )
    return flags_df.withColumns(
        {"fixes": col("opens") != col("closes"), "turns": col("opens").cast("long")}
    )


def _aggregate_quote_flags_by_split(lines: DataFrame) -> DataFrame:
    """Aggregate quote flags per split, counting only the toggles from the last reset onward.

    Tasks pre-aggregate their lines into blocks before the shuffle. ``last_ending`` is the last line that ends a record
    regardless of its initial quote state.
    """
    bit_index = (col("place") % _LINES_PER_BLOCK).cast("int")
    block_start = col("place") - col("place") % _LINES_PER_BLOCK
    blocks_df = (
        _with_quote_flags(lines)
        .groupBy(*_SPLIT_KEYS, block_start.alias("block"))
        .agg(
            *_line_range_aggregates(count("*")),
            F.min(when(col("closes"), col("place"))).alias("first_closing"),
            F.max(when(col("closes") & ~col("opens"), col("place"))).alias(
                "last_ending"
            ),
            F.max(when(col("fixes"), bit_index)).alias("fixing_bit"),
            bit_or(call_function("shiftleft", col("turns"), bit_index)).alias(
                "turning_bits"
            ),
        )
    )
    last_reset_block = F.max(when(isnotnull("fixing_bit"), col("block"))).over(
        Window.partitionBy(*_SPLIT_KEYS)
    )
    toggle_count = bit_count(
        call_function(
            "shiftrightunsigned", col("turning_bits"), zeroifnull("fixing_bit")
        )
    )
    toggles_df = blocks_df.withColumn(
        "turns", when(col("block") >= zeroifnull(last_reset_block), toggle_count)
    )
    return toggles_df.groupBy(*_SPLIT_KEYS).agg(
        *_line_range_aggregates(F.sum("lines")),
        F.min("first_closing").alias("first_closing"),
        F.max("last_ending").alias("last_ending"),
        bool_or(isnotnull("fixing_bit")).alias("fixes"),
        F.sum("turns").alias("turns"),
        bool_or(col("turning_bits") != 0).alias("opens_field"),
    )


def _with_quote_state(df: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` to lines or splits. The first row of each window must start a record."""
    toggles_df = df.withColumn(
        "turned", zeroifnull(F.sum("turns").over(_preceding_rows_window(in_order)))
    )
    toggles_at_reset = zeroifnull(
        F.max(when(col("fixes"), col("turned"))).over(_preceding_rows_window(in_order))
    )
    state_df = toggles_df.withColumn(
        "starts_inside", (col("turned") - toggles_at_reset) % 2 == 1
    )
    return state_df.withColumn(
        "ends_inside", (col("starts_inside") & ~col("fixes")) != (col("turns") % 2 == 1)
    )


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records without a shuffle. Each partition must hold complete records in line order.

    Text is passed to Arrow as binary because it may not be valid UTF-8.
    """

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            buffered = pa.Table.from_batches([*pending_batches, batch])
            resets = buffered["fixes"].to_numpy()
            toggles = buffered["turns"].to_numpy()
            cumulative_toggles = np.cumsum(toggles)
            toggles_at_reset = np.maximum.accumulate(
                np.where(resets, cumulative_toggles - toggles, 0)
            )
            offsets = np.append(
                0, np.flatnonzero((cumulative_toggles - toggles_at_reset) % 2 == 0) + 1
            )
            if len(offsets) > 1:
                texts = buffered["line_text"].combine_chunks()
                records = pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, texts),
                    pa.scalar(b"\n", texts.type),
                )
                record_starts = buffered.select(["file_name", "line_no"]).take(
                    offsets[:-1]
                )
                yield from record_starts.append_column(
                    "line_text", records
                ).to_batches()
            pending_batches = buffered.slice(offsets[-1]).to_batches()

    text = col("line_text")
    flags_df = _with_quote_flags(lines).select(
        "file_name", "line_no", text.cast("binary"), "fixes", "turns"
    )
    records_df = flags_df.mapInArrow(
        assemble_records, "file_name string, line_no long, line_text binary"
    )
    return records_df.withColumn("line_text", text.cast("string"))


def _join_lines(lines: DataFrame, tasks: int) -> DataFrame:
    """Concatenate lines into records with a single shuffle, shared by the window and the aggregation.

    Only lines that continue a record from an earlier split are reassigned to another task.
    """
    target_task = when(col("place") <= col("handed_until"), col("handed_to")).otherwise(
        col("task")
    )
    shuffled_df = lines.select(
        target_task.alias("task"), "file_name", "line_no", "line_text"
    ).repartitionById(tasks, "task")
    task_window = Window.partitionBy("task").orderBy("file_name", "line_no")
    record_start = last(when(~col("starts_inside"), col("line_no")), ignorenulls=True)
    labeled_df = _with_quote_state(
        _with_quote_flags(shuffled_df), task_window
    ).withColumn(
        "record",
        record_start.over(task_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    records_df = labeled_df.groupBy("task", "file_name", "record").agg(
        array_join(sorted_lines, "\n").alias("line_text")
    )
    return records_df.select("file_name", col("record").alias("line_no"), "line_text")


def _preceding_rows_window(in_order: WindowSpec) -> WindowSpec:
    return in_order.rowsBetween(Window.unboundedPreceding, -1)


def _strip_carriage_returns(column: str) -> Column:
    return rtrim(col(column), lit("\r"))
