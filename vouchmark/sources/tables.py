"""Access to the input tables at each stage of cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
)

from vouchmark.functions.text import title_case
from vouchmark.functions.times import (
    valid_timezone_or_null,
    parse_any_timestamp,
    parse_date,
    parse_timestamp,
    parse_utc_timestamp,
    to_local_time,
)
from vouchmark.operators.joins import (
    find_skewed_keys,
    materialize_skewed_keys,
    lookup_join,
)
from vouchmark.operators.reduce import dedupe_rows, row_hash
from vouchmark.operators.sieve import BloomFilter
from vouchmark.sources.files import Location
from vouchmark.sources.schemas import ROW_NUMBER, SOURCE_TABLES, TABLES
from vouchmark.workspace import materialize_with_count

Source = str | Mapping[str, DataFrame]

FILE_ORDER = "file_order"
REFERRAL_KEY = "referral_handle"

# Foreign keys from a referral to the large tables.
_FOREIGN_KEYS = ("referrer_id", "referee_id", "transaction_id")


class SourceError(ValueError):
    """Raised when a table or column is missing, or when a strict run encounters an invalid value."""


@dataclass(frozen=True)
class InputOptions:
    """Options for accepting input that deviates from the standard export format.

    ``any_time_format``
        Also parse timestamps with a space instead of the ``T``, any fractional precision, and an offset or no zone.
    ``columns_by_name``
        Match CSV columns by header name, allowing any order and extra columns.
    ``whole_row_copies``
        Don't trust the ids of Parquet tables or DataFrames: as with CSV, only identical rows are duplicates.
    ``utc_time_spellings``
        Stricter than ``any_time_format``: only full UTC timestamps with up to six fractional digits. Dates are
        parsed as usual.
    ``multi_line_fields``
        Treat a line break inside a quoted CSV field as part of the field rather than the end of the record.
    """

    any_time_format: bool = False
    columns_by_name: bool = False
    whole_row_copies: bool = False
    utc_time_spellings: bool = False
    multi_line_fields: bool = False

    @property
    def fraction_digits(self) -> int:
        """The maximum number of fractional-second digits in parsed timestamps."""
        return 6 if self.any_time_format or self.utc_time_spellings else 3


DEFAULT_INPUT_OPTIONS = InputOptions()


class Tables:
    """The input tables, read from a folder of ``<table>.parquet`` files or from supplied DataFrames.

    Each table is opened and its columns are validated on first access. Skewed keys are detected once, when a join first
    needs them. With ``lazy``, nothing runs eagerly and skew detection stays in the query plan of every join.
    """

    # The column that uniquely identifies a referral.
    referral_key = "referral_id"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        reading: InputOptions = DEFAULT_INPUT_OPTIONS,
        lazy: bool = False,
    ) -> None:
        self.spark = spark
        self.reading = reading
        self.lazy = lazy
        self._source = source
        self._opened: dict[str, DataFrame] = {}
        self._crowded: dict[tuple[str, ...], DataFrame | None] = {}

    def raw(self, name: str) -> DataFrame:
        """Return the rows as they were exported."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def parsed(self, name: str) -> DataFrame:
        """Return the rows with UTC timestamps and a ``file_order``. Invalid timestamps and time zones become null."""
        return parse_rows(self.raw(name), name, self.reading)

    def normalized(self, name: str) -> DataFrame:
        """Return the parsed rows with names, payment statuses and payment types in title case."""
        return title_case_columns(self.parsed(name), name)

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """Return the table's identity columns and the given parsed columns, with duplicate rows removed."""
        return self.parsed(name).select(*TABLES[name].identity, *columns).distinct()

    def deduplicated(self, name: str) -> DataFrame:
        """Return the normalized rows without duplicates. Columns that a job doesn't use are pruned from the scan."""
        return self.normalized(name).dropDuplicates(list(TABLES[name].identity))

    def handle(self) -> Column:
        """Return ``referral_key`` as a non-null join key for joining referrals to their lookup results."""
        return encode_referral_key(self.referral_key)

    def referrals(self, condition: Column | None = None) -> DataFrame:
        """Return distinct referrals, optionally filtered. Partitioning by ``referral_handle`` saves joins a shuffle."""
        df = self.normalized("user_referrals").withColumn(REFERRAL_KEY, self.handle())
        return (df if condition is None else df.where(condition)).dropDuplicates(
            [REFERRAL_KEY]
        )

    def seen_from(self, batch: DataFrame) -> Tables:
        """Return tables that contain at least the rows referenced by a batch of referrals."""
        return BatchTables(self.spark, self._source, batch, self.reading)

    def crowded(self, name: str, column: str) -> DataFrame | None:
        """Return a column's skewed keys. A referral's three foreign keys are checked together in one scan."""
        columns = (
            _FOREIGN_KEYS
            if name == "user_referrals" and column in _FOREIGN_KEYS
            else (column,)
        )
        if (name, *columns) not in self._crowded:
            values_df = self.parsed(name).select(
                explode(array(*columns)).alias("value"), FILE_ORDER
            )
            skewed_keys = find_skewed_keys(values_df, "value", FILE_ORDER)
            self._crowded[name, *columns] = (
                skewed_keys if self.lazy else materialize_skewed_keys(skewed_keys)
            )
        return self._crowded[name, *columns]

    def join_to_referrals(
        self, referrals: DataFrame, lookup: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join a lookup to rows derived from ``user_referrals``, salting null and skewed values of ``key``."""
        if key == self.referral_key:
            # A unique key can't be skewed, and a plain join reuses the partitioning from deduplication.
            return referrals.join(lookup, key, how)
        return lookup_join(
            referrals,
            lookup,
            key,
            how,
            self.referral_key,
            self.crowded("user_referrals", key),
        )

    def _open(self, name: str) -> DataFrame:
        spec = TABLES[name]
        if isinstance(self._source, Mapping):
            _check_columns(
                name, self._source[name].columns if name in self._source else None
            )
            return self._source[name].select(*spec.columns)
        path = f"{self._source}/{name}.parquet"
        _check_columns(name, Location(self.spark, path).parquet_columns())
        return self.spark.read.schema(spec.ddl).parquet(path)


class UnkeyedTables(Tables):
    """Tables loaded from plain files, where keys are not unique and duplicates are identified by the entire row.

    Each supplied DataFrame must have its own ``file_order``. Deduplication keeps the first occurrence of each row.
    """

    referral_key = FILE_ORDER

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        reading: InputOptions = DEFAULT_INPUT_OPTIONS,
    ) -> None:
        super().__init__(spark, source, reading)
        self._normalized: dict[str, DataFrame] = {}

    def handle(self) -> Column:
        # Cast to the stored type, which has nullable fields. Casting in a later join would cause a shuffle.
        return col(FILE_ORDER).cast(
            self.raw("user_referrals").schema[FILE_ORDER].dataType.simpleString()
        )

    def seen_from(self, batch: DataFrame) -> Tables:
        return self

    def parsed(self, name: str) -> DataFrame:
        return self.raw(name).withColumns(build_parse_expressions(name, self.reading))

    def normalized(self, name: str) -> DataFrame:
        if name not in self._normalized:
            self._normalized[name] = _deduplicate(super().normalized(name), name)
        return self._normalized[name]

    def deduplicated(self, name: str) -> DataFrame:
        return self.normalized(name)

    def _open(self, name: str) -> DataFrame:
        return self._source[name]


class BatchTables(Tables):
    """The input tables, scoped to one stored batch of referrals.

    The large tables are filtered at scan time, so irrelevant rows are never shuffled. A batch that is small enough to
    broadcast filters them with a semi join; a larger one uses a ``BloomFilter`` of its keys.
    """

    MAX_BROADCAST_KEYS = 500_000

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        batch: DataFrame,
        reading: InputOptions = DEFAULT_INPUT_OPTIONS,
    ) -> None:
        super().__init__(spark, source, reading)
        self._batch = batch
        self._batch_rows = batch.count()

    def parsed(self, name: str) -> DataFrame:
        spec, df = TABLES[name], self.raw(name)
        if spec.joined_from:
            batch_keys = self._batch.select(col(spec.joined_from).alias(spec.join_key))
            if self._batch_rows <= self.MAX_BROADCAST_KEYS:
                df = df.join(broadcast(batch_keys), spec.join_key, "left_semi")
            else:
                df = BloomFilter(batch_keys.dropna()).passing(df)
        return parse_rows(df, name, self.reading)

    def crowded(self, name: str, column: str) -> DataFrame | None:
        if name == "user_referrals":
            return find_skewed_keys(self._batch, column, FILE_ORDER, self._batch_rows)
        return super().crowded(name, column)


def encode_referral_key(id_column: str) -> Column:
    """Encode a referral id as a non-null string, with a distinct value for null."""
    return coalesce(concat(id_column, lit("+")), lit(""))


def open_tables(spark: SparkSession, source: Source, reading: InputOptions) -> Tables:
    """Open the seven source tables with the given input options."""
    tables = Tables(spark, source, reading)
    if not reading.whole_row_copies:
        return tables

    def read_with_file_order(name: str) -> DataFrame:
        df = tables.raw(name)
        tie_break = row_hash(df.columns).alias("tie_break")
        return df.withColumn(FILE_ORDER, struct(TABLES[name].order, tie_break)).drop(
            ROW_NUMBER
        )

    return UnkeyedTables(
        spark, {name: read_with_file_order(name) for name in SOURCE_TABLES}, reading
    )


def build_parse_expressions(
    name: str, reading: InputOptions = DEFAULT_INPUT_OPTIONS
) -> dict[str, Column]:
    """Return a parse expression for each of a table's timestamp, date and time zone columns."""
    spec = TABLES[name]
    time_parser, date_parser = (
        parse_utc_timestamp if reading.utc_time_spellings else parse_timestamp
    ), parse_date
    if reading.any_time_format:
        time_parser = date_parser = parse_any_timestamp
    return {
        **{column: time_parser(col(column)) for column in spec.times},
        **{column: date_parser(col(column)) for column in spec.days},
        **({spec.zone: valid_timezone_or_null(spec.zone)} if spec.zone else {}),
    }


def parse_rows(
    df: DataFrame, name: str, reading: InputOptions = DEFAULT_INPUT_OPTIONS
) -> DataFrame:
    """Parse the timestamps and time zones in a batch or stream of the named table, and add ``file_order``."""
    return df.withColumns(
        {**build_parse_expressions(name, reading), FILE_ORDER: col(TABLES[name].order)}
    )


def title_case_columns(df: DataFrame, name: str) -> DataFrame:
    """Convert the named table's free-text columns to title case."""
    return df.withColumns(
        {column: title_case(column) for column in TABLES[name].titled}
    )


def localize_timestamps(df: DataFrame, name: str) -> DataFrame:
    """Convert each row's main timestamp to the row's time zone, if the named table has a time zone column."""
    spec = TABLES[name]
    return (
        df.withColumn(spec.main_time, to_local_time(spec.main_time, spec.zone))
        if spec.zone
        else df
    )


def _deduplicate(df: DataFrame, name: str) -> DataFrame:
    """Remove duplicate rows. Large tables fully compare only rows that share a hash of their uncleaned columns."""
    spec = TABLES[name]
    if not spec.joined_from and name != "user_referrals":
        return dedupe_rows(df, FILE_ORDER)
    hashed_df = df.withColumn(
        "_hash",
        row_hash(
            df.drop(FILE_ORDER, *build_parse_expressions(name), *spec.titled).columns
        ),
    )
    duplicate_hashes, count = materialize_with_count(
        hashed_df.groupBy("_hash").count().where(col("count") > 1).select("_hash")
    )
    bloom = BloomFilter(duplicate_hashes)
    columns = [*df.drop(FILE_ORDER).columns, FILE_ORDER]
    if not count:
        return df.select(*columns)
    return (
        bloom.failing(hashed_df)
        .select(*columns)
        .union(dedupe_rows(bloom.passing(hashed_df).drop("_hash"), FILE_ORDER))
    )


def _check_columns(name: str, actual_columns: list[str] | None) -> None:
    if actual_columns is None:
        raise SourceError(f"Table {name} is missing.")
    missing = [
        column for column in TABLES[name].columns if column not in actual_columns
    ]
    if missing:
        raise SourceError(f"Table {name} lacks these columns: {', '.join(missing)}.")
