"""Tests for erasing the PII of closed accounts. All names and phone numbers are synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import member, payment, referral, update, write_table, write_tables
from vouchmark.plans.audit.report import build_report
from vouchmark.plans.upkeep import erasure
from vouchmark.plans.upkeep.erasure import (
    PersonalDataStore,
    closed_account_erasure,
    erase_stored_accounts,
)
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import SourceError, Tables

EXPECTED = [
    ("user_logs", "name", 6, 2, 3),
    ("user_logs", "phone_number", 6, 3, 1),
    ("user_referrals", "referee_name", 4, 2, 2),
    ("user_referrals", "referee_phone", 4, 2, 1),
    ("referral_updates", "referee_name", 1, 1, 0),
    ("referral_updates", "referee_phone", 1, 0, 0),
    ("referral_report", "referee_name", 3, 1, 2),
    ("referral_report", "referee_phone", 3, 1, 1),
    ("referral_report", "referrer_name", 3, 1, 2),
    ("referral_report", "referrer_phone_number", 3, 1, 2),
]


@pytest.fixture
def source(tmp_path):
    """Write input tables where Cy's account is closed, Ana's was closed and reopened, and both share a phone number."""
    cy = member("cy", name="secret cy", phone_number="")
    cy_referral = referral(
        "a", referee_id="cy", referee_name="secret c", referee_phone="secret 1"
    )
    members = [
        cy,
        cy,
        member("cy", phone_number="555", is_deleted=True),
        member(name="ana", is_deleted=True),
    ]
    members += [
        member(name="ana", phone_number="555"),
        member(None, name="nobody", is_deleted=True),
    ]
    referrals = [
        cy_referral,
        cy_referral,
        referral("b", referrer_id="cy", referee_name="bo", referee_phone="555"),
    ]
    referrals.append(referral("c", referee_id="CY", referee_name="other"))
    updates = [update("a", 1, referee_id="cy", referee_name="secret cyril")]
    tables = dict(
        user_logs=members,
        user_referrals=referrals,
        referral_updates=updates,
        paid_transactions=[payment()],
    )
    return write_tables(tmp_path / "in", **tables)


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def find_files_with_secrets(folder):
    parquet_paths = (
        path
        for path, content in read_file_contents(folder).items()
        if content.startswith(b"PAR1")
    )
    return [
        path
        for path in parquet_paths
        if "secret" in str(pq.ParquetFile(path).read().to_pylist()).lower()
    ]


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_erases_pii_from_every_file_and_preserves_audit_results(
    spark, tmp_path, source, monkeypatch, max_broadcast
):
    monkeypatch.setattr(erasure, "MAX_BROADCAST_KEYS", max_broadcast)
    source_contents = read_file_contents(source)
    output = tmp_path / "out"
    assert_same_rows(
        closed_account_erasure(spark, source, str(output)).collect(), EXPECTED
    )
    assert (find_files_with_secrets(output), read_file_contents(source)) == (
        [],
        source_contents,
    )

    stored_dfs = {
        path.stem: spark.read.parquet(str(path))
        for path in output.glob("store/*.parquet")
    }
    tables = {
        name: Tables(spark, source).raw(name) for name in SOURCE_TABLES
    } | stored_dfs
    assert_same_rows(
        stored_dfs["referral_report"].collect(),
        build_report(Tables(spark, tables)).collect(),
    )
    assert all(
        "comment" in field.metadata for field in stored_dfs["referral_report"].schema
    )


def test_rewrites_only_files_with_pii_to_erase(spark, tmp_path, source):
    closed_account_erasure(spark, source, str(tmp_path))
    store = tmp_path / "store"
    updates_dir = tmp_path / "store/referral_updates.parquet"
    write_table(
        updates_dir / "clean.parquet",
        "referral_updates",
        [update("b", 2, referee_name="bo")],
    )
    before = read_file_contents(store)
    late_update = update("a", 2, referee_id="cy", referee_name="secret")
    write_table(updates_dir / "late é.parquet", "referral_updates", [late_update])
    assert ("referral_updates", "referee_name", 3, 2, 1) in erase_stored_accounts(
        spark, str(store)
    ).collect()
    after = read_file_contents(store)
    assert all(
        after[path] == before[path]
        for path in before
        if path.parent.suffix == ".parquet"
    )
    erase_stored_accounts(spark, str(store))
    assert (read_file_contents(store), find_files_with_secrets(store)) == (after, [])


def test_rerun_recovers_from_crash_between_file_and_checksum_updates(
    spark, tmp_path, source, monkeypatch
):
    store = str(tmp_path / "out/store")
    original_replace = os.replace
    PersonalDataStore(spark, store).fill(Tables(spark, source))
    assert len(find_files_with_secrets(store)) >= 4

    def replace_then_fail(*paths):
        original_replace(*paths)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patched.setattr(os, "replace", replace_then_fail)
        erase_stored_accounts(spark, store)
    assert_same_rows(erase_stored_accounts(spark, store).collect(), EXPECTED)
    assert find_files_with_secrets(tmp_path / "out") == []


def test_rejects_folder_that_is_not_a_store(spark, source):
    with pytest.raises(SourceError, match="lacks these tables: referral_report"):
        erase_stored_accounts(spark, source)
