"""Declared column types of the seven raw referral tables.

Raw exports keep times, dates and flags as text; only ids and lookup keys are
integers.  Reading with a declared schema binds columns by name and never
lets inference turn codes such as ``0812`` into numbers.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, type]) -> StructType:
    return StructType([StructField(name, kind(), True) for name, kind in cols])


S, L = StringType, LongType

TABLE_SCHEMAS: dict[str, StructType] = {
    "user_referrals": _schema(
        ("referral_id", S),
        ("referral_at", S),
        ("referee_id", S),
        ("referee_name", S),
        ("referee_phone", S),
        ("referral_reward_id", L),
        ("referral_source", S),
        ("referrer_id", S),
        ("transaction_id", S),
        ("updated_at", S),
        ("user_referral_status_id", L),
    ),
    "user_referral_logs": _schema(
        ("id", L),
        ("user_referral_id", S),
        ("source_transaction_id", S),
        ("created_at", S),
        ("is_reward_granted", S),
    ),
    "user_logs": _schema(
        ("id", L),
        ("user_id", S),
        ("name", S),
        ("phone_number", S),
        ("homeclub", S),
        ("timezone_homeclub", S),
        ("membership_expired_date", S),
        ("is_deleted", S),
    ),
    "lead_logs": _schema(
        ("id", L),
        ("lead_id", S),
        ("source_category", S),
        ("preferred_location", S),
        ("current_status", S),
        ("created_at", S),
        ("timezone_location", S),
    ),
    "paid_transactions": _schema(
        ("transaction_id", S),
        ("transaction_status", S),
        ("transaction_at", S),
        ("transaction_location", S),
        ("timezone_transaction", S),
        ("transaction_type", S),
    ),
    "user_referral_statuses": _schema(("id", L), ("description", S), ("created_at", S)),
    "referral_rewards": _schema(("id", L), ("reward_value", S), ("created_at", S), ("reward_type", L)),
}

REFERRAL_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Days added to memberships; only the reward ledger reads it.
TABLE_SCHEMAS["membership_extensions"] = _schema(
    ("id", L),
    ("user_id", S),
    ("referral_id", S),
    ("days_added", S),
    ("reason", S),
    ("applied_at", S),
    ("is_reversed", S),
)

# What each table holds and how it joins the referral; used by the overview
# and documentation jobs.
TABLE_DESCRIPTIONS: dict[str, tuple[str, str]] = {
    "user_referrals": (
        "One row per referral: who referred whom, when, through which channel, with which reward and status.",
        "referral_id (key); referrer_id -> user_logs.user_id; transaction_id -> paid_transactions; "
        "referee_id -> lead_logs.lead_id; referral_reward_id -> referral_rewards.id; "
        "user_referral_status_id -> user_referral_statuses.id",
    ),
    "user_referral_logs": (
        "Audit events of the referral workflow, including reward grants; several per referral, some late or re-sent.",
        "id (arrival order); user_referral_id -> user_referrals.referral_id; source_transaction_id -> paid_transactions",
    ),
    "user_logs": (
        "Snapshots of member records (name, phone, home club and its zone, expiry, deletion); a higher id is later.",
        "id (snapshot order); user_id <- user_referrals.referrer_id",
    ),
    "lead_logs": (
        "Snapshots of sales leads with their acquisition category and status; replayed exports repeat rows.",
        "id (snapshot order); lead_id <- user_referrals.referee_id",
    ),
    "paid_transactions": (
        "Membership purchases with status, time, club and zone, and whether the member is new.",
        "transaction_id <- user_referrals.transaction_id or user_referral_logs.source_transaction_id",
    ),
    "user_referral_statuses": (
        "Lookup of referral statuses: pending (Menunggu), successful (Berhasil), failed (Tidak Berhasil).",
        "id <- user_referrals.user_referral_status_id",
    ),
    "referral_rewards": (
        "Lookup of reward offers; the reward text carries the number of free days.",
        "id <- user_referrals.referral_reward_id",
    ),
}


def csv_file_name(table: str) -> str:
    """File name of a table's CSV export; lead snapshots are exported as ``lead_log.csv``."""
    return "lead_log.csv" if table == "lead_logs" else f"{table}.csv"
