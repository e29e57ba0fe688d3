"""Local wall-clock times from per-row zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refwatch.functions.times import resolve_zone, to_local
from refwatch.operators.joins import left_join


def localize_paid_transactions(clean_txn: DataFrame) -> DataFrame:
    """Add ``transaction_at_local``: the transaction's wall clock in its own zone."""
    return clean_txn.withColumn(
        "transaction_at_local", to_local(F.col("transaction_at"), resolve_zone("timezone_transaction"))
    )


def localize_member_expiry(clean_members: DataFrame) -> DataFrame:
    """Add ``membership_expired_date_local``: the expiry instant on the home club's clock."""
    return clean_members.withColumn(
        "membership_expired_date_local",
        to_local(F.col("membership_expired_date"), resolve_zone("timezone_homeclub")),
    )


def localize_lead_times(clean_leads: DataFrame) -> DataFrame:
    """Add ``created_at_local``: the lead snapshot's creation time in the lead's zone."""
    return clean_leads.withColumn(
        "created_at_local", to_local(F.col("created_at"), resolve_zone("timezone_location"))
    )


def member_zone_lookup(clean_members: DataFrame) -> DataFrame:
    """(user_id, referrer_zone): the zone text of each member's highest-id snapshot.

    The latest snapshot wins even when its zone is null; earlier snapshots
    never fill it in.  A grouped ``max_by`` aggregates partially on each
    executor before the shuffle.
    """
    return clean_members.groupBy("user_id").agg(F.max_by("timezone_homeclub", "id").alias("referrer_zone"))


def localize_referrals(clean_referrals: DataFrame, zones: DataFrame) -> DataFrame:
    """Referral and update times on the referring member's home-club clock."""
    joined = left_join(
        clean_referrals,
        zones,
        left_key="referrer_id",
        right_key="user_id",
        spread=F.col("referral_id"),
    )
    zone = resolve_zone("referrer_zone")
    return joined.select(
        "referral_id",
        "referrer_id",
        "referrer_zone",
        "referral_at",
        to_local(F.col("referral_at"), zone).alias("referral_at_local"),
        "updated_at",
        to_local(F.col("updated_at"), zone).alias("updated_at_local"),
    )


def localize_referral_logs(clean_logs: DataFrame, localized_referrals: DataFrame) -> DataFrame:
    """Log event times in the zone of the member who made the referral (two hops)."""
    zones = localized_referrals.select(F.col("referral_id").alias("_rid"), "referrer_zone")
    joined = left_join(clean_logs, zones, left_key="user_referral_id", right_key="_rid", spread=F.col("id").cast("string"))
    return joined.select(
        "id",
        "user_referral_id",
        "created_at",
        to_local(F.col("created_at"), resolve_zone("referrer_zone")).alias("created_at_local"),
    )
