import csv
import io
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.odd_rows import INVALID_TIMESTAMPS
from tests.rows import create_df
from vouchmark.functions import times
from vouchmark.functions.csv_fields import split_fields
from vouchmark.functions.text import comparable_name, extract_number, title_case

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply(spark, column_fn, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


@fast_settings
@given(
    st.lists(
        st.text("abZ 3'-_\t\néÉжЖ龘ßǆªŉʼⓐ😀", max_size=12), min_size=50, max_size=100
    )
)
def test_title_case_matches_python(spark, texts):
    assert apply(spark, title_case, texts) == [text.title() for text in texts]


def test_title_case_preserves_spaces_and_nulls(spark):
    texts = ["12ab3cd", "o'zel 3ka", " DAY_PASS  ", "", None]
    assert apply(spark, title_case, texts) == [
        "12Ab3Cd",
        "O'Zel 3Ka",
        " Day_Pass  ",
        "",
        None,
    ]


def test_comparable_name_collapses_only_spaces(spark):
    assert apply(spark, comparable_name, [" ÁNA   Bel ", "a\t b", "  ", None]) == [
        "ána bel",
        "a\t b",
        None,
        None,
    ]


def test_extract_number_returns_first_digit_sequence(spark):
    texts = ["7 days", "none", "-5 d", "1.5 months", "bonus 021 + 3", "٣ days", None]
    assert apply(spark, extract_number, texts) == [7, None, 5, 1, 21, None, None]


def test_timestamps_and_dates_are_parsed_strictly(spark):
    assert apply(
        spark, times.parse_timestamp, [*INVALID_TIMESTAMPS, "0000-01-01T00:00:00Z"]
    ) == [None] * (len(INVALID_TIMESTAMPS) + 1)
    assert apply(spark, times.parse_timestamp, ["2025-03-09T02:30:00.25Z"]) == [
        datetime(2025, 3, 9, 2, 30, 0, 250000)
    ]
    dates = ["2024-02-29", "2025-02-29", "2025-2-1", " 2025-02-01"]
    assert apply(spark, times.parse_date, dates) == [
        datetime(2024, 2, 29),
        None,
        None,
        None,
    ]


def test_to_local_time_uses_row_timezone_when_valid(spark):
    utc = times.parse_timestamp(lit("2024-03-10T02:30:00Z"))
    zones = [
        "Asia/Makassar",
        "America/New_York",
        "Asia/Kolkata",
        None,
        "Mars/Base",
        "+07:00",
        "PST",
        "asia/jakarta",
    ]
    actual = apply(
        spark,
        lambda _: times.to_local_time(utc, times.valid_timezone_or_null("text")),
        zones,
    )
    assert [f"{time:%d %H:%M}" for time in actual] == [
        "10 10:30",
        "09 21:30",
        "10 08:00",
    ] + ["10 02:30"] * 5


def test_to_local_time_supports_every_known_timezone(spark):
    utc = times.parse_timestamp(lit("2024-03-10T02:30:00Z"))
    assert all(
        apply(
            spark,
            lambda zone: times.to_local_time(utc, zone),
            sorted(times.zone_names()),
        )
    )


def test_timestamp_arithmetic_ignores_session_daylight_saving(spark):
    def derive_time_fields(text):
        time = times.parse_timestamp(text)
        midnight = times.parse_date(lit("2025-03-09"))
        floor = times.floor_to_minutes(time, 10)
        utc = times.strip_timezone(text.cast("timestamp"))
        return struct(
            times.millis_between(midnight, time),
            floor,
            times.month_label(time),
            utc == time,
        )

    assert apply(spark, derive_time_fields, ["2025-03-09T02:39:59.999Z"]) == [
        (9_599_999, datetime(2025, 3, 9, 2, 30), "2025-03", True)
    ]


@fast_settings
@given(
    st.lists(
        st.lists(st.text('ab ,"é\\', max_size=5), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply(spark, split_fields, buffer.getvalue().splitlines()) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a,"open', '"closed"x,b', 'a,"b""', 'pla"in, "quote"']
    assert apply(spark, split_fields, lines) == [
        None,
        None,
        None,
        ['pla"in', ' "quote"'],
    ]


def test_split_fields_handles_very_long_quoted_field(spark):
    assert apply(spark, split_fields, ['"' + 'a""' * 100_000 + '",b']) == [
        ['a"' * 100_000, "b"]
    ]
