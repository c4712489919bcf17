"""Timestamp and time zone expressions.

All timestamps are ``timestamp_ntz`` values in either UTC or local time. These expressions must not depend on the
session time zone, so they avoid ``date_trunc``, ``date_format`` and ``timestampdiff``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    date_part,
    expr,
    lit,
    make_dt_interval,
    minute,
    month,
    regexp_replace,
    substring_index,
    trim,
    trunc,
    unix_micros,
    when,
    year,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,3})?"
# IANA names that Spark resolves but Java's list of available zone IDs omits.
_FIXED_OFFSET_ZONES = {"EST", "GMT+0", "GMT-0", "HST", "MST"}


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` as UTC. Return null for other formats and invalid timestamps."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Like ``parse_timestamp``, but also accept a space for ``T``, microseconds, and ``+00:00`` or no offset."""
    pattern = rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|\+00:00)?\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_any_timestamp(text: Column) -> Column:
    """Parse an ISO-like date or timestamp with a space or ``T``, any precision and an optional offset (default UTC)."""
    with_seconds = regexp_replace(trim(text), r"\A(.{11}\d\d:\d\d)(?!:)", "$1:00")
    time_pattern = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
    offset_pattern = r" ?(?:Z|UTC|[-+]\d\d(?::?\d\d)?)"
    has_offset, is_naive = (
        with_seconds.rlike(rf"\A{_DATE_PATTERN}{suffix}\z")
        for suffix in (time_pattern + offset_pattern, f"(?:{time_pattern})?")
    )
    utc_timestamp = strip_timezone(with_seconds.try_cast("timestamp"))
    return when(has_offset, utc_timestamp).when(
        is_naive, with_seconds.try_cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a timestamp at midnight. Return null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("timestamp_ntz"))


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names that Spark supports."""
    zone_ids_str = (
        SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    java_zones = {
        name
        for name in zone_ids_str.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    }
    return frozenset(java_zones | _FIXED_OFFSET_ZONES)


def valid_timezone_or_null(column_name: str) -> Column:
    """Return the column value if it exactly matches an IANA time zone name, otherwise null."""
    zone_literals = ", ".join(f"'{name}'" for name in sorted(zone_names()))
    return when(expr(f"`{column_name}` IN ({zone_literals})"), col(column_name))


def to_local_time(utc_timestamp: Column | str, timezone: Column | str) -> Column:
    """Convert a UTC timestamp to each row's time zone, leaving it unchanged if the time zone is null."""
    return coalesce(
        convert_timezone(lit("UTC"), timezone, utc_timestamp), utc_timestamp
    )


def strip_timezone(timestamp: Column | str) -> Column:
    """Convert a time zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def month_index(timestamp: Column | str) -> Column:
    """Return the number of calendar months since year 0, so that consecutive months differ by one."""
    return year(timestamp) * 12 + month(timestamp) - 1


def same_month(left: Column | str, right: Column | str) -> Column:
    """Check whether two timestamps have the same year and month."""
    return month_index(left) == month_index(right)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to the start of its time bucket. ``minutes`` must divide an hour evenly."""
    bucket_offset = make_dt_interval(
        mins=minute(timestamp) % minutes, secs=date_part(lit("SECOND"), timestamp)
    )
    return timestamp - bucket_offset


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in milliseconds."""
    return ((end - start).cast("decimal(15,3)") * 1000).cast("bigint")
