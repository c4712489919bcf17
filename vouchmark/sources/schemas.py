"""Schema definitions for all input tables."""

from __future__ import annotations

from dataclasses import dataclass

ROW_NUMBER = "row_no"


@dataclass(frozen=True)
class TableSpec:
    """A table's stored schema and the metadata needed to clean it.

    ``order`` is the column that defines the file order. ``identity`` is the deduplication key.
    ``times`` and ``days`` hold UTC strings, localized using the ``zone`` column. ``titled`` columns are title-cased.
    Referrals join to a large table by matching their ``joined_from`` column to the table's ``join_key``.
    """

    columns: dict[str, str]
    order: str = "id"
    identity: tuple[str, ...] = ("id",)
    times: tuple[str, ...] = ()
    days: tuple[str, ...] = ()
    zone: str | None = None
    titled: tuple[str, ...] = ()
    join_key: str | None = None
    joined_from: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def exported_columns(self) -> dict[str, str]:
        """The columns of the table's CSV export, which omits the row number because line order implies it."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != ROW_NUMBER
        }

    @property
    def main_time(self) -> str:
        """The table's primary timestamp or date column."""
        return (self.times + self.days)[0]


_REFERRAL_COLUMNS = {
    "row_no": "bigint",
    "referral_at": "string",
    "referral_id": "string",
    "referee_id": "string",
    "referee_name": "string",
    "referee_phone": "string",
    "referral_reward_id": "bigint",
    "referral_source": "string",
    "referrer_id": "string",
    "transaction_id": "string",
    "updated_at": "string",
    "user_referral_status_id": "bigint",
}

# The seven tables that the audit joins.
SOURCE_TABLES = {
    "user_referrals": TableSpec(
        _REFERRAL_COLUMNS,
        order="row_no",
        identity=("referral_id",),
        times=("referral_at", "updated_at"),
        titled=("referee_name",),
    ),
    "user_referral_statuses": TableSpec(
        {"id": "bigint", "description": "string", "created_at": "string"},
        times=("created_at",),
    ),
    "referral_rewards": TableSpec(
        {
            "id": "bigint",
            "reward_value": "string",
            "created_at": "string",
            "reward_type": "bigint",
        },
        times=("created_at",),
    ),
    "user_logs": TableSpec(
        {
            "id": "bigint",
            "user_id": "string",
            "name": "string",
            "phone_number": "string",
            "homeclub": "string",
            "timezone_homeclub": "string",
            "membership_expired_date": "string",
            "is_deleted": "boolean",
        },
        days=("membership_expired_date",),
        zone="timezone_homeclub",
        titled=("name",),
        join_key="user_id",
        joined_from="referrer_id",
    ),
    "paid_transactions": TableSpec(
        {
            "row_no": "bigint",
            "transaction_id": "string",
            "transaction_status": "string",
            "transaction_at": "string",
            "transaction_location": "string",
            "timezone_transaction": "string",
            "transaction_type": "string",
        },
        order="row_no",
        identity=("row_no",),
        times=("transaction_at",),
        zone="timezone_transaction",
        titled=("transaction_status", "transaction_type"),
        join_key="transaction_id",
        joined_from="transaction_id",
    ),
    "user_referral_logs": TableSpec(
        {
            "id": "bigint",
            "user_referral_id": "string",
            "source_transaction_id": "string",
            "created_at": "string",
            "is_reward_granted": "boolean",
        },
        times=("created_at",),
        join_key="user_referral_id",
        joined_from="referral_id",
    ),
    "lead_log": TableSpec(
        {
            "id": "bigint",
            "lead_id": "string",
            "source_category": "string",
            "created_at": "string",
            "preferred_location": "string",
            "timezone_location": "string",
            "current_status": "string",
        },
        times=("created_at",),
        zone="timezone_location",
        join_key="lead_id",
        joined_from="referee_id",
    ),
}

TABLES = {
    **SOURCE_TABLES,
    "referral_updates": TableSpec(
        {**_REFERRAL_COLUMNS, "export_date": "date"},
        order="row_no",
        identity=("row_no",),
        times=("referral_at", "updated_at"),
        titled=("referee_name",),
    ),
    "referral_reviews": TableSpec(
        {
            "id": "bigint",
            "referral_id": "string",
            "reviewed_at": "string",
            "is_fraud": "boolean",
        },
        times=("reviewed_at",),
    ),
    "export_lines": TableSpec(
        {"file_name": "string", "line_no": "bigint", "line_text": "string"},
        order="line_no",
        identity=("file_name", "line_no"),
    ),
}
