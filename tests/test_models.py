import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.rows import create_df, member, payment, referral, write_tables
from tests.shuffles import large_source, wide_shuffles, written_rows
from vouchmark.plans.models.anomalies import referrer_anomaly_scores
from vouchmark.plans.models.forecast import club_referral_forecast, extrapolate
from vouchmark.plans.models.people import person_resolution
from vouchmark.plans.models.scores import fraud_score_model, referral_success_model
from vouchmark.plans.models.segments import referrer_segments
from vouchmark.plans.models.signals import compute_phone_signals, build_referral_signals
from vouchmark.sources.schemas import TABLES
from vouchmark.sources.tables import Tables

ALT_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def roc_auc(labelled_scores):
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def write_modified_copy(source_dir, target_dir, table_name, referral_ids, overrides):
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }
    tables[table_name] = [
        row | overrides if row["referral_id"] in referral_ids else row
        for row in reversed(tables[table_name])
    ]
    return write_tables(target_dir, **tables)


def test_extrapolation_follows_trend_and_weekly_seasonality_and_clips_at_zero():
    days = np.arange(308)
    series = (100 + days / 5) * np.array([1, 1, 1, 1, 2, 3, 0])[days % 7]
    assert extrapolate(series[:280], 28) == pytest.approx(series[280:], rel=0.02)
    assert extrapolate(np.arange(70.0)[::-1], 28).min() == 0


def test_phone_signals_flag_reuse_at_any_frequency(spark):
    rows = [
        (f"{use_count}-{n}", f"phone {use_count}", "ana")
        for use_count in (1, 49, 50, 5_000)
        for n in range(use_count)
    ]
    rows += [(f"desk-{n}", "placeholder", f"member {n}") for n in range(300)] + [
        ("none", None, "ana")
    ]
    referrals_df = create_df(
        spark, rows, "referral_id string, referee_phone string, referrer_id string"
    )
    signals_df = (
        referrals_df.join(compute_phone_signals(referrals_df), "referral_id")
        .drop("referral_id", "referrer_id")
        .distinct()
    )
    assert {row[0]: row[1:] for row in signals_df.collect()} == {
        None: (False, False, 0, 0),
        "phone 1": (False, False, 0, 0),
        "phone 49": (True, True, 5, 0),
        "phone 50": (True, True, 5, 0),
        "phone 5000": (True, True, 12, 0),
        "placeholder": (True, False, 8, 8),
    }


def test_anomalies_not_covered_by_rules_outscore_high_volume_and_normal_referrers(
    spark, tmp_path
):
    rng = random.Random(1)
    referrals = []
    payments = []

    def add_referrals(referrer_id, count, minute=None, delay=None, **overrides):
        for _ in range(count):
            name = f"person {len(referrals)}"
            offset = timedelta(minutes=rng.randrange(500_000))
            referral_at = datetime(2024, 1, 1) + offset
            referral_at = (
                referral_at if minute is None else referral_at.replace(minute=minute)
            )
            paid_at = referral_at + (
                delay or timedelta(minutes=rng.randrange(60, 5_000))
            )
            fields = (
                dict.fromkeys(["referee_name", "referee_phone", "transaction_id"], name)
                | overrides
            )
            timestamps = dict.fromkeys(
                ["referral_at", "updated_at"], f"{referral_at.isoformat()}Z"
            )
            referrals.append(
                referral(name, referrer_id=referrer_id, **timestamps, **fields)
            )
            payments.append(payment(name, transaction_at=f"{paid_at.isoformat()}Z"))

    add_referrals("desk", 300)
    for i in range(100):
        add_referrals(f"member {i}", 1 + i % 8)
    add_referrals("on the hour", 25, minute=0)
    add_referrals("pays at once", 6, delay=timedelta(seconds=5))
    add_referrals("one phone", 6, referee_phone="same")
    input_dir = write_tables(
        tmp_path, user_referrals=referrals, paid_transactions=payments
    )
    required_tables = (
        "user_referrals",
        "paid_transactions",
        "user_referral_logs",
        "user_logs",
    )
    scores_df = referrer_anomaly_scores(
        spark,
        {
            name: spark.read.parquet(f"{input_dir}/{name}.parquet")
            for name in required_tables
        },
    )
    top_rows = scores_df.orderBy("anomaly_score", ascending=False).take(3)
    assert {row.referrer_id: row.main_measure for row in top_rows} == {
        "on the hour": "minute_of_hour_cosine",
        "pays at once": "minutes_to_payment",
        "one phone": "repeated_phones",
    }


def test_person_resolution_requires_both_name_and_context_to_match(spark, tmp_path):
    members = [
        member("a1", name="Mira Solen", phone_number="old"),
        member("a1", name="Mira Solen", phone_number="new"),
        member("a2", name="MIRA  SOLLEN", phone_number="new"),
        member("sibling", name="Tavi Solen", phone_number="new"),
        member("namesake", name="Mira Solen", phone_number="other"),
        member("short 1", name="Bo Li", phone_number="shared"),
        member("short 2", name="Bo Lu", phone_number="shared"),
    ]
    referrals = [
        referral("r1", referee_id="a3", referee_name="mira solan", referee_phone="old"),
        referral("r2", referee_name="mira solan", referee_phone="burner"),
        referral(
            "r3",
            referee_id="later",
            referee_name="mira solan",
            referral_at="2024-07-01T00:00:00Z",
        ),
        referral("r4", referee_id="sibling"),
        referral(
            "r5",
            referee_id="twice met 1",
            referee_name="Ayu",
            referee_phone="own",
            referrer_id="bo",
        ),
        referral(
            "r6",
            referee_id="twice met 2",
            referee_name="Ayo",
            referee_phone="own",
            referrer_id="bo",
        ),
    ]
    shared_phone_ids = [f"crowd {i}" for i in range(300)]
    for i, identity_id in enumerate(shared_phone_ids):
        name = "Dewi Lestari" if i < 40 else f"stranger {i}"
        referrals.append(
            referral(
                identity_id,
                referee_id=identity_id,
                referee_name=name,
                referee_phone="0",
                referrer_id=identity_id,
            )
        )
    actual = person_resolution(
        spark, write_tables(tmp_path, user_logs=members, user_referrals=referrals)
    ).collect()
    singletons = {
        name: (name, 1)
        for name in (
            "sibling",
            "namesake",
            "short 1",
            "short 2",
            "later",
            *shared_phone_ids,
        )
    }
    linked = dict.fromkeys(["a1", "a2", "a3", "referral:r2"], ("a1", 4))
    linked |= dict.fromkeys(["twice met 1", "twice met 2"], ("twice met 1", 2))
    assert {
        row.identity_id: (row.person_id, row.identities) for row in actual
    } == singletons | linked
    assert [row.identity_id for row in actual if row.is_member and row.is_referee] == [
        "sibling"
    ]


def test_referral_signals_shuffle_full_rows_once(spark, tmp_path):
    with large_source(spark, tmp_path) as source, written_rows() as written_dfs:
        build_referral_signals(Tables(spark, source))
        assert wide_shuffles(written_dfs[0]) == 1
