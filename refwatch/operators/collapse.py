"""History tables collapsed to one row per key.

Every output column separately takes the value of the best-ranked row in
which that column is not null, so a result row may combine several input
rows.  ``max_by``/``min_by`` with a rank that is null for null values do this
in one grouped aggregate that combines partially before the shuffle, so even
a key holding a large share of all rows is reduced on each executor first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_non_null(value: str, rank: Column, highest: bool = True) -> Column:
    """Value of ``value`` from the best-ranked row where it is not null."""
    guarded = F.when(F.col(value).isNotNull(), rank)
    pick = F.max_by if highest else F.min_by
    return pick(F.col(value), guarded).alias(value)


def collapse(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    rank: Column,
    highest: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per non-null ``key`` with the best non-null value of each column."""
    aggs = [best_non_null(c, rank, highest) for c in columns]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs, *extra)


def log_rank() -> Column:
    """Ranking of audit-log rows: with a transaction first, then newest, null times last, then lowest id."""
    return F.struct(
        F.col("source_transaction_id").isNotNull().cast("int").alias("has_txn"),
        F.col("created_at").isNotNull().cast("int").alias("has_time"),
        F.col("created_at").alias("created_at"),
        (-F.col("id")).alias("neg_id"),
    )


def best_log_per_referral(logs: DataFrame, with_local: bool = False) -> DataFrame:
    """One audit-log row per referral key; ``log_rows`` counts the key's rows."""
    cols = ["source_transaction_id", "created_at"]
    if with_local:
        cols.append("created_at_local")
    cols.append("is_reward_granted")
    return collapse(logs, "user_referral_id", cols, log_rank(), extra=[F.count(F.lit(1)).alias("log_rows")])


MEMBER_ATTRIBUTES = (
    "name",
    "phone_number",
    "homeclub",
    "timezone_homeclub",
    "membership_expired_date",
    "membership_expired_date_local",
    "is_deleted",
)


def member_latest_snapshot(localized_members: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Latest known value of each member attribute (highest id among non-null rows)."""
    return collapse(
        localized_members,
        "user_id",
        MEMBER_ATTRIBUTES,
        F.col("id"),
        extra=[F.count(F.lit(1)).alias("snapshot_count"), *extra],
    )


LEAD_ATTRIBUTES = ("source_category", "preferred_location", "current_status", "created_at", "timezone_location")


def lead_first_touch(clean_leads: DataFrame) -> DataFrame:
    """Earliest known value of each lead attribute (lowest id among non-null rows).

    Replayed copies share their id and values, so they change no attribute;
    ``snapshot_count`` counts distinct snapshot ids.
    """
    return collapse(
        clean_leads,
        "lead_id",
        LEAD_ATTRIBUTES,
        F.col("id"),
        highest=False,
        extra=[F.count_distinct("id").alias("snapshot_count")],
    )
