"""Column profiling for named DataFrames. The number of scans per table is independent of its column count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from vouchmark.functions.numbers import total
from vouchmark.operators.ordered import top_n_per_group
from vouchmark.operators.reshape import create_literal_df, union_all
from vouchmark.operators.sketches import (
    group_by_partition_range,
    estimate_distinct_count,
    distinct_sketch,
)

NamedTables = dict[str, DataFrame]

_COLUMN_KEYS = ["table_name", "column_name"]
# Unpivoted rows identify their column by an index across all tables, which is cheaper to shuffle than two names.
_COLUMN_NUMBER = "column_number"


def count_nulls(tables: NamedTables) -> DataFrame:
    """Return each column's 1-based position, data type and null count."""
    null_counts = {
        table_name: df.selectExpr(
            *(f"count_if(`{name}` IS NULL) AS `{name}`" for name in df.columns)
        )
        for table_name, df in tables.items()
    }
    return _join_column_metadata(
        tables, _unpivot_tables(null_counts, "null_count"), "position", "data_type"
    )


def profile(tables: NamedTables) -> DataFrame:
    """Return each column's 1-based position, data type, null count and exact distinct count.

    All tables share two shuffles. The first is keyed by value, so no column has to fit in one task.
    """
    counts_df = (
        _value_counts(tables)
        .groupBy(_COLUMN_NUMBER)
        .agg(
            total("row_count", isnull("value")).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    return _join_column_metadata(tables, counts_df, "position", "data_type").fillna(0)


def approximate_profile(tables: NamedTables) -> DataFrame:
    """Return each column's exact row and null counts and approximate distinct count. Only sketches are shuffled."""

    def summarize_columns(df: DataFrame) -> DataFrame:
        summaries = (
            struct(
                count("*").alias("rows"),
                count(name).alias("filled"),
                distinct_sketch(name).alias("sketch"),
            )
            for name in df.columns
        )
        return (
            group_by_partition_range(df)
            .agg(*summaries)
            .drop("_task_group")
            .toDF(*df.columns)
        )

    row_count = F.sum("summary.rows")
    non_null_count = F.sum("summary.filled")
    estimates_df = (
        _unpivot_tables(
            {table_name: summarize_columns(df) for table_name, df in tables.items()},
            "summary",
        )
        .groupBy(_COLUMN_NUMBER)
        .agg(
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            least(estimate_distinct_count("summary.sketch"), non_null_count).alias(
                "approx_distinct"
            ),
        )
    )
    return _join_column_metadata(tables, estimates_df).fillna(0)


def top_values(tables: NamedTables, limit: int) -> DataFrame:
    """Return each column's most frequent non-null values, with their share of the table's total rows."""
    table_sizes_df = union_all(
        df.agg(lit(table_name).alias("table_name"), count("*").alias("table_rows"))
        for table_name, df in tables.items()
    )
    counts_df = _value_counts(tables).where(isnotnull("value"))
    top_df = top_n_per_group(
        counts_df, [_COLUMN_NUMBER], [desc("row_count"), asc("value")], limit, "place"
    )
    with_metadata_df = _join_column_metadata(tables, top_df).where(isnotnull("place"))
    return with_metadata_df.join(table_sizes_df, "table_name").select(
        *_COLUMN_KEYS,
        "place",
        "value",
        "row_count",
        (col("row_count") / col("table_rows")).alias("share"),
    )


def describe(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and comment, with its maximum value as an example."""
    examples_df = df.selectExpr(
        *(f"string(max(`{name}`)) AS `{name}`" for name in df.columns)
    )
    description_df = _join_column_metadata(
        {"": df},
        _unpivot_tables({"": examples_df}, "example"),
        "position",
        "data_type",
        "description",
    )
    return description_df.drop("table_name")


def _value_counts(tables: NamedTables) -> DataFrame:
    """Count rows per column and value, with values cast to string. Null is counted as a value."""
    string_tables = {
        table_name: df.selectExpr(
            *(f"string(`{name}`) AS `{name}`" for name in df.columns)
        )
        for table_name, df in tables.items()
    }
    return (
        _unpivot_tables(string_tables, "value")
        .groupBy(_COLUMN_NUMBER, "value")
        .agg(count("*").alias("row_count"))
    )


def _unpivot_tables(tables: NamedTables, value_column: str) -> DataFrame:
    """Unpivot the tables to one row per table, row and column. All columns must have the same type."""
    unpivoted_dfs, column_offset = [], 0
    for df in tables.values():
        stack_args = ", ".join(
            f"{index}, `{name}`" for index, name in enumerate(df.columns, column_offset)
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(df.columns)}, {stack_args}) AS ({_COLUMN_NUMBER}, {value_column})"
            )
        )
        column_offset += len(df.columns)
    return union_all(unpivoted_dfs)


def _join_column_metadata(
    tables: NamedTables, metrics_df: DataFrame, *metadata_columns: str
) -> DataFrame:
    """Join the metrics to table names, column names and the selected metadata. Columns without metrics get nulls."""
    fields = [
        (table_name, *indexed_field)
        for table_name, df in tables.items()
        for indexed_field in enumerate(df.schema, start=1)
    ]
    metadata_records = (
        {
            _COLUMN_NUMBER: index,
            "table_name": table_name,
            "column_name": field.name,
            "position": position,
            "data_type": field.dataType.simpleString(),
            "description": field.metadata.get("comment"),
        }
        for index, (table_name, position, field) in enumerate(fields)
    )
    ddl = f"{_COLUMN_NUMBER} int, table_name string, column_name string, position int, data_type string, description string"
    metadata_df = create_literal_df(
        metrics_df.sparkSession, metadata_records, ddl
    ).select(_COLUMN_NUMBER, *_COLUMN_KEYS, *metadata_columns)
    return metadata_df.join(metrics_df, _COLUMN_NUMBER, "left").drop(_COLUMN_NUMBER)
