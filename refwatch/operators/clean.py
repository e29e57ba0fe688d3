"""Typing and tidying of the raw referral tables.

Each cleaner keeps one row per input row and the table's column order; any
extra column (such as a stored-order column) passes through untouched.  Null
tokens become nulls before any parsing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from refwatch.functions.flags import parse_flag
from refwatch.functions.numbers import first_number
from refwatch.functions.text import clean_label, strip_text
from refwatch.functions.times import parse_date_instant, parse_instant
from refwatch.functions.tokens import null_if_token

Rule = Callable[[Column], Column]


def _apply(df: DataFrame, rules: Mapping[str, Rule], extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Null tokens to null in string columns, then the per-column rules, in place."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = null_if_token(f.name)
        if f.name in rules:
            c = rules[f.name](c)
        out.append(c.alias(f.name))
    for name, expr in (extra or {}).items():
        out.append(expr.alias(name))
    return df.select(*out)


def clean_user_referrals(df: DataFrame) -> DataFrame:
    """Referrals: times as UTC instants, the source label stripped and title-cased."""
    return _apply(df, {"referral_at": parse_instant, "updated_at": parse_instant, "referral_source": clean_label})


def clean_user_referral_logs(df: DataFrame) -> DataFrame:
    """Audit log: event time as an instant, the reward flag as a boolean."""
    return _apply(df, {"created_at": parse_instant, "is_reward_granted": parse_flag})


def clean_user_logs(df: DataFrame) -> DataFrame:
    """Member snapshots: expiry as midnight UTC, the deleted flag, the zone only stripped."""
    return _apply(
        df,
        {"membership_expired_date": parse_date_instant, "is_deleted": parse_flag, "timezone_homeclub": strip_text},
    )


def clean_lead_logs(df: DataFrame) -> DataFrame:
    """Lead snapshots: creation time, title-cased category and status, stripped zone."""
    return _apply(
        df,
        {
            "created_at": parse_instant,
            "source_category": clean_label,
            "current_status": clean_label,
            "timezone_location": strip_text,
        },
    )


def clean_paid_transactions(df: DataFrame) -> DataFrame:
    """Transactions: time with milliseconds, title-cased status and type, stripped zone."""
    return _apply(
        df,
        {
            "transaction_at": parse_instant,
            "transaction_status": clean_label,
            "transaction_type": clean_label,
            "timezone_transaction": strip_text,
        },
    )


def clean_referral_rewards(df: DataFrame) -> DataFrame:
    """Reward lookup: ``num_reward_days`` from the reward text, the text title-cased."""
    days = first_number(null_if_token("reward_value"))
    return _apply(df, {"reward_value": clean_label, "created_at": parse_instant}, extra={"num_reward_days": days})


def clean_user_referral_statuses(df: DataFrame) -> DataFrame:
    """Status lookup: labels stripped and title-cased, creation time parsed."""
    return _apply(df, {"description": clean_label, "created_at": parse_instant})


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "user_referrals": clean_user_referrals,
    "user_referral_logs": clean_user_referral_logs,
    "user_logs": clean_user_logs,
    "lead_logs": clean_lead_logs,
    "paid_transactions": clean_paid_transactions,
    "user_referral_statuses": clean_user_referral_statuses,
    "referral_rewards": clean_referral_rewards,
}


def clean_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every table of a catalog according to its name."""
    return {name: CLEANERS[name](df) for name, df in raw.items()}
