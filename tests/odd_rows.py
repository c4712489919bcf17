"""Generate random tables with ties, boundary values, nulls and malformed data. All data is synthetic and deliberately corrupted.

Values are drawn from small pools so that keys collide and timestamps fall exactly on the jobs' window boundaries.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.rows import LOOKUP_TABLES
from vouchmark.sources.schemas import SOURCE_TABLES, TABLES

# Month ends, a year end, and the hours skipped or repeated by DST transitions in the US and Australia.
BASE_TIMESTAMPS = [
    "2025-01-31T16:30",
    "2025-03-09T02:00",
    "2025-04-05T15:30",
    "2025-11-02T01:00",
    "2025-12-31T09:30",
]
OFFSETS_MS = [
    0,
    0,
    1,
    250,
    600_000,
    600_001,
    1_200_000,
    1_800_000,
    1_800_001,
    3_600_000,
    3_600_001,
    2_592_000_000,
]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-01-01T24:00:00Z",
    "2025-01-01T10:00:60Z",
    "2025-01-01 10:00:00Z",
    "2025-01-01T10:00:00",
    "2025-01-01T10:00:00Z\n",
    "2025-01-01T10:00:00.1234Z",
    "2025-01-01T10:00:00+07:00",
]
DATES = [
    "2025-01-31",
    "2025-02-01",
    "2026-06-01",
    "2026-06-01",
    "2026-06-02",
    "9999-12-20",
    "2025-02-30",
    "2026-6-1",
    "",
]
TIMEZONES = ["Asia/Jakarta"] * 4 + [
    "Asia/Kolkata",
    "Australia/Sydney",
    "America/New_York",
    "asia/jakarta",
    "+07:00",
    "",
]
CLUBS = ["NORTH", "NORTH", "NORTH", "north", " NORTH ", 'SÜD, "ALT"', ""]
NAMES = [
    *(
        "ana bel",
        "ANA  BEL ",
        "ana bell",
        "ana belll",
        "ana bal",
        "na bel",
        "ána bel",
        "ana be😀",
        "ana be😁",
    ),
    *(
        "a",
        "b",
        "",
        "  ",
        "null",
        'o\'zel "3ka", jr',
        "жюль 龘x",
        "two\nlines",
        "back\\slash\r\n",
        "z" * 300,
        "z" * 301,
    ),
]


def generate_edge_case_tables(seed: int, size: int = 300) -> dict[str, list[dict]]:
    """Generate all input tables. The only guarantee is that rows with the same identity key are exact duplicates."""
    rng = random.Random(seed)
    tables = {
        name: _rows(rng, name, size)
        for name in TABLES
        if name not in (*LOOKUP_TABLES, "export_lines")
    } | LOOKUP_TABLES
    for i, row in enumerate(tables["user_referrals"]):
        row.update(referral_id=f"r{i}", row_no=row["row_no"] // 3000)
    with_duplicates = {
        name: rows + rng.choices(rows, k=1 + len(rows) // 10)
        for name, rows in tables.items()
    }
    return with_duplicates | {
        "export_lines": [
            line
            for name in SOURCE_TABLES
            for line in _to_export_rows(rng, name, with_duplicates[name])
        ]
    }


def _rows(rng: random.Random, table_name: str, size: int) -> list[dict]:
    def generate_timestamp() -> str:
        if rng.random() < 0.08:
            return rng.choice(INVALID_TIMESTAMPS)
        timestamp = datetime.fromisoformat(rng.choice(BASE_TIMESTAMPS)) + timedelta(
            milliseconds=rng.choice(OFFSETS_MS)
        )
        return (
            timestamp.isoformat(timespec="milliseconds").rstrip("0").rstrip(".") + "Z"
        )

    def generate_key(prefix: str, cardinality: int, hot_key_fraction: float) -> str:
        return prefix + str(
            0 if rng.random() < hot_key_fraction else rng.randrange(cardinality)
        )

    spec = TABLES[table_name]
    generators = {
        spec.times: generate_timestamp,
        spec.days: lambda: rng.choice(DATES),
        (spec.zone,): lambda: rng.choice(TIMEZONES),
        ("referrer_id", "user_id"): lambda: generate_key("p", size // 4, 0.3),
        ("referee_id", "lead_id"): lambda: generate_key("p", size, 0.05),
        ("referral_id", "user_referral_id"): lambda: generate_key(
            "r", size + size // 5, 0.3
        ),
        ("transaction_id", "source_transaction_id"): lambda: generate_key(
            "t", size, 0.02
        ),
        ("referee_phone", "phone_number"): lambda: generate_key("t", 4 * size, 0.05),
        ("referee_name", "name"): lambda: rng.choice(NAMES),
        ("homeclub", "transaction_location", "preferred_location"): lambda: rng.choice(
            CLUBS
        ),
        ("referral_reward_id",): lambda: rng.choice([1, 1, 1, 1, 2, 3, 9]),
        ("user_referral_status_id",): lambda: rng.choice([1, 2, 2, 2, 3, 9]),
        ("referral_source",): lambda: rng.choice(
            ["User Sign Up", "Draft Transaction", "Lead", "Lead", "lead", ""]
        ),
        ("transaction_status",): lambda: rng.choice(
            ["PAID", "PAID", "paid", "pAID", "PAID ", "VOID"]
        ),
        ("transaction_type",): lambda: rng.choice(["NEW", "NEW", "new", "DAY_PASS"]),
        ("source_category",): lambda: rng.choice(["Online", "Offline", ""]),
        ("current_status",): lambda: rng.choice(
            ["Open", "Open", "Trial", "Won", "Lost"]
        ),
        ("is_deleted", "is_fraud"): lambda: rng.random() < 0.1,
        ("is_reward_granted",): lambda: rng.random() < 0.5,
        ("export_date",): lambda: date(2026, 1, rng.randint(1, 3)),
    }
    column_generators = {
        column: generate
        for columns, generate in generators.items()
        for column in columns
        if column in spec.columns
    }
    required_columns = (
        ("referral_id", "export_date") if table_name == "referral_updates" else ()
    )
    return [
        {
            column: (
                None
                if rng.random() < 0.07 and column not in required_columns
                else generate()
            )
            for column, generate in column_generators.items()
        }
        | {spec.order: order_key}
        for order_key in rng.sample(range(-1000 * size, 1000 * size), size)
    ]


def _to_export_rows(
    rng: random.Random, table_name: str, rows: list[dict]
) -> list[dict]:
    def format_csv_field(value: object) -> str:
        text = (
            rng.choice(["", "null", "N/A", "None"])
            if value is None
            else " ".join(str(value).splitlines())
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    def maybe_corrupt(line: str) -> str | None:
        corrupted_lines = [
            None,
            "",
            " ",
            line + ",",
            '"' + line,
            '"x"' + line,
            "+" + line,
            line + ' "',
            "9" * 19 + line,
        ]
        return rng.choice(corrupted_lines) if rng.random() < 0.1 else line

    columns = SOURCE_TABLES[table_name].exported_columns
    header = ",".join(columns)
    export_rows = []
    for file_stem, first_line in {
        "odd 1+%41": header,
        "odd_é": header,
        "odd_blank": None,
        "odd_wide": header + ",more",
    }.items():
        lines = [
            first_line,
            *(
                maybe_corrupt(",".join(format_csv_field(row.get(c)) for c in columns))
                for row in rows
                if rng.random() < 0.6
            ),
        ]
        export_rows += [
            {
                "file_name": f"{table_name}/{file_stem}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(lines, 1)
        ]
    return export_rows
