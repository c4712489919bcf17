"""Load CSV exports and assign a validation outcome to every record.

Files are laid out as ``<folder>/<table>/<name>.csv``, or ``<folder>/<table>.csv`` for a single-file table. All files
are parsed in a single scan that materializes the typed rows of each table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from vouchmark.functions.csv_fields import (
    fits_type,
    fits_wide_type,
    present_value,
    split_fields,
)
from vouchmark.functions.numbers import is_true, total
from vouchmark.operators.reshape import explode_records
from vouchmark.session import unless_set
from vouchmark.sources.csv_records import CsvRecords
from vouchmark.sources.files import Location
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import (
    FILE_ORDER,
    DEFAULT_INPUT_OPTIONS,
    InputOptions,
    SourceError,
    UnkeyedTables,
)
from vouchmark.sources.text_files import read_text_lines
from vouchmark.workspace import materialize_partitioned

ACCEPTED = "accepted"
REJECTION_REASONS = ("bad_header", "bad_shape", "bad_type")

_NOT_ACCEPTED = "other"
# Whole-stage codegen would fuse the parsing into a method too large for the JVM to JIT-compile.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class Dialect:
    """A source system's export format: the schema of each table (``layouts``) and a type validator (``fits``).

    With ``spelled_nulls``, tokens such as ``null`` and ``NA`` are parsed as null. Otherwise only an empty unquoted
    field is null.
    """

    layouts: Mapping[str, Mapping[str, str]]
    fits: Callable[[Column, str], Column]
    spelled_nulls: bool = True

    def column_names(self) -> Column:
        """Return the expected column names for each row's ``table_name``, or null for an unknown table."""
        map_args = (
            lit(item)
            for name, columns in self.layouts.items()
            for item in (name, list(columns))
        )
        return try_element_at(create_map(*map_args), "table_name")


# The clubs' raw exports, where numbers with more than 18 digits are invalid.
RAW_EXPORT = Dialect(
    {name: spec.exported_columns for name, spec in SOURCE_TABLES.items()}, fits_type
)
# The referral scheme's own export, whose IDs use the full 64-bit range.
FLAT_EXPORT = Dialect(RAW_EXPORT.layouts, fits_wide_type)
# A database dump, which includes row numbers and distinguishes null from any string value.
DUMP = Dialect(
    {name: spec.columns for name, spec in SOURCE_TABLES.items()},
    fits_wide_type,
    spelled_nulls=False,
)


class CsvLoad:
    """Records from a set of export files, each validated against its table's declared schema.

    A file is rejected entirely (``bad_header``) unless its first record exactly matches the table's header; with
    ``columns_by_name`` the header only has to contain each column once. Individual records are rejected for malformed
    quoting or a wrong field count (``bad_shape``), or for an invalid number or boolean (``bad_type``). Empty lines
    have no outcome. Timestamps and time zones remain strings.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        reading: InputOptions = DEFAULT_INPUT_OPTIONS,
        dialect: Dialect = RAW_EXPORT,
    ) -> None:
        """Parse and validate the output of ``read_text_lines``, which must come directly from the file scan."""
        records = CsvRecords(lines_df, reading.multi_line_fields)
        self._reading, self._dialect = reading, dialect
        self._files = _validate_headers(
            records.headers, dialect, reading.columns_by_name
        )
        with unless_set(lines_df.sparkSession, _CODEGEN_SETTINGS):
            self._stored = records.store(
                lambda df: materialize_partitioned(_parse_records(df, dialect), "part"),
                self._files,
            )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        table: str | None = None,
        reading: InputOptions = DEFAULT_INPUT_OPTIONS,
    ) -> CsvLoad:
        """Load every file under a folder, or only the files of the given table."""
        entries = [
            name
            for name in (table, f"{table}.csv")
            if table and Location(spark, f"{folder}/{name}").exists()
        ]
        return cls(read_text_lines(spark, folder, entries if table else None), reading)

    @classmethod
    def of_all_tables(
        cls,
        spark: SparkSession,
        folder: str,
        reading: InputOptions = DEFAULT_INPUT_OPTIONS,
    ) -> CsvLoad:
        """Load a folder, raising ``SourceError`` if any source table has neither a subfolder nor a file in it."""
        found_tables = {
            name.removesuffix(".csv") for name in Location(spark, folder).children()
        }
        if missing := [name for name in SOURCE_TABLES if name not in found_tables]:
            raise SourceError(f"These tables are missing: {', '.join(missing)}.")
        return cls.from_folder(spark, folder, reading=reading)

    @classmethod
    def without_loss(
        cls,
        spark: SparkSession,
        folder: str,
        entries: list[str],
        reading: InputOptions,
        dialect: Dialect,
    ) -> CsvLoad:
        """Load the given files or subfolders, one per table, and fail unless every record is accepted.

        Raises ``SourceError`` naming any entry that is missing or has no header, or the first invalid file or record.
        """
        if missing := [
            name for name in entries if not Location(spark, f"{folder}/{name}").exists()
        ]:
            raise SourceError(f"These are missing from {folder}: {', '.join(missing)}.")
        load = cls(read_text_lines(spark, folder, entries), reading, dialect)
        first_bad_header = F.min(
            when(~col("header_ok"), struct("file_name", "lacking", "repeated"))
        )
        tables_with_header, bad_header = load._files.agg(
            collect_set("table_name"), first_bad_header
        ).first()
        if empty_entries := [
            name
            for name in entries
            if name.removesuffix(".csv") not in tables_with_header
        ]:
            raise SourceError(f"There is no header in {', '.join(empty_entries)}.")
        if bad_header:
            raise SourceError(
                f"File {bad_header.file_name} {_describe_header_error(bad_header.lacking, bad_header.repeated)}."
            )
        load.require_all_accepted()
        return load

    def require_all_accepted(self) -> None:
        """Raise ``SourceError`` with the file name and line number of the first rejected record, if any."""
        if first_rejected := self.rejected().orderBy("file_name", "line_no").first():
            raise SourceError(
                f"{first_rejected.reason} in {first_rejected.file_name}, line {first_rejected.line_no}"
            )

    def accepted(self, table: str) -> DataFrame:
        """Return a table's typed rows, with a ``file_order`` struct of ``file_name`` and ``line_no``."""
        schema = self._dialect.layouts[table]
        return self._stored(table).select(
            *(
                col(_slot_column_name(i, data_type)).alias(name)
                for i, (name, data_type) in enumerate(schema.items())
            ),
            struct("file_name", "line_no").alias(FILE_ORDER),
        )

    def tables(self) -> UnkeyedTables:
        """Return the accepted rows of all seven source tables as input for the audit."""
        tables = {name: self.accepted(name) for name in SOURCE_TABLES}
        return UnkeyedTables(self._files.sparkSession, tables, self._reading)

    def rejected(self) -> DataFrame:
        """Return the rejected records with their file name, line number, raw text and rejection reason."""
        rejected_df = self._stored(_NOT_ACCEPTED).where(isnotnull("outcome"))
        return rejected_df.select(
            "file_name", "line_no", "line_text", col("outcome").alias("reason")
        )

    def audit(self) -> DataFrame:
        """Return per-file counts of records by outcome and of missing values in accepted records."""
        by_file = self._stored(*SOURCE_TABLES, _NOT_ACCEPTED).groupBy(
            "file_name", "header_ok"
        )
        counts_df = by_file.agg(
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in (ACCEPTED, *REJECTION_REASONS)
            ),
            total("missing_values").alias("missing_values"),
        )
        return counts_df.select(
            "file_name", _table_name().alias("table_name"), *counts_df.columns[1:]
        )


def _validate_headers(
    headers_df: DataFrame, dialect: Dialect, by_name: bool
) -> DataFrame:
    """Validate each file's header and add its field count (``width``) and the index of each table column (``places``)."""
    parsed_df = headers_df.withColumns(
        {"table_name": _table_name(), "names": split_fields(col("header"))}
    )
    expected = dialect.column_names()
    actual = coalesce("names", array())
    errors = {
        "lacking": array_except(expected, actual),
        "repeated": F.filter(
            expected, lambda name: size(actual) - size(array_remove(actual, name)) > 1
        ),
    }
    is_valid = (
        size(concat(*errors.values())) == 0
        if by_name
        else col("header") == array_join(expected, ",")
    )
    positions = transform(
        expected, lambda name: array_position(actual, name).cast("int") - 1
    )
    validated_df = parsed_df.withColumns(
        {
            "header_ok": is_true(is_valid),
            "width": size(actual),
            "places": positions,
            **errors,
        }
    )
    return validated_df.drop("header", "names")


def _describe_header_error(missing: list[str], duplicates: list[str]) -> str:
    if missing or duplicates:
        return f"{'lacks' if missing else 'repeats'} these columns: {', '.join(missing or duplicates)}"
    return "has its columns in another order, or more of them"


def _parse_records(records_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Cast accepted records to typed values in their table's partition (``part``). Only other records keep their raw text."""
    line = col("line_text")
    max_columns = max(map(len, dialect.layouts.values()))
    fields_df = records_df.select(
        "*",
        explode_records(
            [dict(fields=split_fields(line, blank_is_null=not dialect.spelled_nulls))]
        ),
    )
    values = [get("fields", get("places", i)) for i in range(max_columns)]
    if dialect.spelled_nulls:
        values = list(map(present_value, values))
    # Route each value only to the (position, type) slot matching its declared type, because failed casts are very slow.
    tables_by_slot = defaultdict(list)
    for table, columns in dialect.layouts.items():
        for slot in enumerate(columns.values()):
            tables_by_slot[slot].append(table)
    slots = {
        slot: when(col("table_name").isin(tables), values[slot[0]])
        for slot, tables in tables_by_slot.items()
    }
    outcome = (
        when((line == "") | (col("line_no") == 1), None)
        .when(~col("header_ok"), "bad_header")
        .when(~is_true(array_size("fields") == col("width")), "bad_shape")
        .when(
            reduce(
                and_,
                (
                    dialect.fits(text, data_type)
                    for (_, data_type), text in slots.items()
                ),
            ),
            ACCEPTED,
        )
        .otherwise("bad_type")
    )
    is_accepted = is_true(col("outcome") == ACCEPTED)
    null_count = size("places") - sum(value.isNotNull().cast("int") for value in values)
    return fields_df.select("*", explode_records([dict(outcome=outcome)])).select(
        *("file_name", "line_no", "header_ok", "outcome"),
        when(is_accepted, col("table_name")).otherwise(_NOT_ACCEPTED).alias("part"),
        when(~is_accepted, line).alias("line_text"),
        when(is_accepted, null_count).alias("missing_values"),
        *(
            when(is_accepted, text.cast(data_type)).alias(
                _slot_column_name(i, data_type)
            )
            for (i, data_type), text in slots.items()
        ),
    )


def _slot_column_name(position: int, data_type: str) -> str:
    """Return the name of the storage column that all tables share for this position and data type."""
    return f"{data_type}_{position}"


def _table_name() -> Column:
    return regexp_replace("file_name", r"(?s)/.*|\.csv\z", "")
