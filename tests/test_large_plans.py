"""Tests that force the query plans used for large tables onto small inputs."""

import pytest
from tests.rows import configured, create_df, member, write_tables
from vouchmark.operators import joins
from vouchmark.plans.audit.report import build_verdict_rows
from vouchmark.sources.tables import BatchTables, Tables


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "CROWDED_ROWS", 3)
    monkeypatch.setattr(BatchTables, "MAX_BROADCAST_KEYS", 0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, conf):
        yield


def test_verdict_plan_prunes_unused_columns_and_tables(spark, mixed_dir):
    verdicts_df = build_verdict_rows(Tables(spark, mixed_dir)).select(
        "is_business_logic_valid"
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "transaction_type" in plan
    assert not [
        column
        for column in ("referee_name", "phone_number", "lead_id", "is_reward_granted")
        if column in plan
    ]


def test_batch_too_large_to_broadcast_still_filters_tables(
    spark, tmp_path, as_if_large
):
    input_dir = write_tables(
        tmp_path, user_logs=[member(f"m{i // 2}") for i in range(200)]
    )
    batch_df = create_df(spark, [("m7",), ("stranger",), (None,)], "referrer_id string")
    assert [
        row.user_id
        for row in BatchTables(spark, input_dir, batch_df).parsed("user_logs").collect()
    ] == ["m7", "m7"]
