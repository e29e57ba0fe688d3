"""Reward days granted by referrals against the membership days booked for them: totals, single matches and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.flags import parse_flag
from refwatch.functions.numbers import first_number
from refwatch.functions.text import clean_label
from refwatch.functions.times import parse_instant
from refwatch.functions.tokens import nullify_tokens
from refwatch.operators.collapse import best_log_per_referral
from refwatch.operators.joins import left_join
from refwatch.operators.matching import match_in_order
from refwatch.plans.context import ReferralData
from refwatch.plans.profiling import materialize
from refwatch.sources.tables import read_table

BOOKING_REASON = "Referral Reward"
BOOKED_WITHIN_SECONDS = 60 * 86_400
_ROUNDING = 0.001


def reward_grants(data: ReferralData) -> DataFrame:
    """``user_id, referral_id, days, granted_at``: referrals whose log grants a reward of some days to a known referrer."""
    logs = best_log_per_referral(data.clean["user_referral_logs"]).where("is_reward_granted")
    logs = logs.select(F.col("user_referral_id").alias("referral_id"), F.col("created_at").alias("granted_at"))
    rewards = data.clean["referral_rewards"].groupBy("id").agg(F.first("num_reward_days").alias("days")).where("days > 0")
    referrals = data.clean["user_referrals"].where("referrer_id is not null")
    granted = referrals.join(logs, "referral_id")
    return granted.join(rewards, granted["referral_reward_id"] == rewards["id"]).select(
        F.col("referrer_id").alias("user_id"), "referral_id", "days", "granted_at"
    )


def reward_bookings(extensions: DataFrame) -> DataFrame:
    """``booking_id, user_id, referral_id, days, applied_at``: extensions booked as referral rewards and not taken back."""
    booked = nullify_tokens(extensions).where(
        F.col("user_id").isNotNull()
        & (clean_label(F.col("reason")) == BOOKING_REASON)
        & ~F.coalesce(parse_flag(F.col("is_reversed")), F.lit(False))
    )
    return booked.select(
        F.col("id").alias("booking_id"),
        "user_id",
        "referral_id",
        F.coalesce(first_number(F.col("days_added")), F.lit(0.0)).alias("days"),
        parse_instant(F.col("applied_at")).alias("applied_at"),
    )


def referral_reward_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: reward days granted and booked, grants never booked and bookings without a grant.

    Grants and bookings are counted together per member and referral, so one
    grouping replaces the joins between them in both directions.
    """
    grants = reward_grants(ReferralData(spark, data_dir)).drop("granted_at")
    bookings = reward_bookings(read_table(spark, data_dir, "membership_extensions")).drop("booking_id", "applied_at")
    entries = grants.withColumn("_grant", F.lit(1)).unionByName(bookings.withColumn("_grant", F.lit(0)))
    is_grant = F.col("_grant") == 1
    per_referral = entries.groupBy("user_id", "referral_id").agg(
        F.count_if(is_grant).alias("grants"),
        F.coalesce(F.sum(F.when(is_grant, F.col("days"))), F.lit(0.0)).alias("granted_days"),
        F.count_if(~is_grant).alias("bookings"),
        F.coalesce(F.sum(F.when(~is_grant, F.col("days"))), F.lit(0.0)).alias("applied_days"),
    )
    # Entries without a referral id match nothing.
    alone = F.col("referral_id").isNull()
    totals = per_referral.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("grants", "granted_days", "bookings", "applied_days")],
        F.sum(F.when(alone | (F.col("bookings") == 0), F.col("grants")).otherwise(0)).alias("unapplied_grants"),
        F.sum(F.when(alone | (F.col("grants") == 0), F.col("bookings")).otherwise(0)).alias("unearned_bookings"),
    )
    open_days = F.col("granted_days") - F.col("applied_days")
    return totals.select(
        "user_id",
        "grants",
        "granted_days",
        "bookings",
        "applied_days",
        F.when(F.abs(open_days) < _ROUNDING, 0.0).otherwise(open_days).alias("open_days"),
        "unapplied_grants",
        "unearned_bookings",
    )


def match_bookings(grants: DataFrame, bookings: DataFrame) -> DataFrame:
    """``grants`` with the ``booking_id`` that paid each one, or null; no booking pays two.

    A booking of the same member that names the referral comes first, the
    earliest of several.  The other grants, in order of time, take the member's
    earliest unused booking without a referral that was applied within
    ``BOOKED_WITHIN_SECONDS``.
    """
    order = F.struct(F.col("applied_at").isNull(), "applied_at", "booking_id")
    named = bookings.where("referral_id is not null").groupBy("user_id", "referral_id")
    direct = grants.join(named.agg(F.min_by("booking_id", order).alias("_named")), ["user_id", "referral_id"], "left")
    waiting = direct.where("_named is null").select("user_id", F.col("referral_id").alias("request"), F.col("granted_at").alias("at"))
    unnamed = bookings.where("referral_id is null").select("user_id", F.col("booking_id").alias("offer"), F.col("applied_at").alias("at"))
    queued = match_in_order(waiting, unnamed, "user_id", "at", BOOKED_WITHIN_SECONDS)
    matched = direct.join(queued, direct["referral_id"] == queued["request"], "left")
    return matched.select(*grants.columns, F.coalesce("_named", "offer").alias("booking_id"))


def reward_booking_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each granted reward with the booking that paid it and the delay, and what is left over on either side."""
    bookings = reward_bookings(read_table(spark, data_dir, "membership_extensions"))
    matched = match_bookings(reward_grants(ReferralData(spark, data_dir)), bookings)
    grants = materialize(spark, matched.withColumnRenamed("days", "granted_days"), "matched_grants")
    bookings = bookings.drop("referral_id").withColumnRenamed("days", "applied_days")
    booked = grants.join(bookings.drop("user_id"), "booking_id").withColumn("outcome", F.lit("booked"))
    unpaid = grants.where("booking_id is null").withColumn("outcome", F.lit("not booked"))
    unearned = bookings.join(grants, "booking_id", "left_anti").withColumn("outcome", F.lit("not granted"))
    rows = booked.unionByName(unpaid, allowMissingColumns=True).unionByName(unearned, allowMissingColumns=True)
    delay = (F.unix_micros("applied_at") - F.unix_micros("granted_at")) / 3_600_000_000
    return rows.select(
        "user_id",
        "referral_id",
        "booking_id",
        "outcome",
        "granted_at",
        "applied_at",
        delay.alias("delay_hours"),
        "granted_days",
        "applied_days",
    )


def reward_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to book (above 0) or to take back (below 0), so that members hold what their valid referrals earned."""
    matches = reward_booking_matches(spark, data_dir).select("user_id", "referral_id", "booking_id", "granted_days", "applied_days")
    judged = ReferralData(spark, data_dir).evaluated().select(F.col("referral_id").alias("_referral"), "condition_a", "invalid_reason")
    rows = left_join(matches, judged, "referral_id", "_referral", F.coalesce(F.col("booking_id").cast("string"), F.lit("")))
    rows = rows.select(
        "user_id",
        "referral_id",
        "booking_id",
        F.when(F.col("condition_a"), F.col("granted_days")).otherwise(0.0).alias("due_days"),
        F.coalesce("applied_days", F.lit(0.0)).alias("booked_days"),
        F.coalesce("invalid_reason", F.lit("")).alias("invalid_reason"),
    )
    open_days = F.col("due_days") - F.col("booked_days")
    return rows.where(F.abs(open_days) >= _ROUNDING).select(
        "user_id", "referral_id", "booking_id", "due_days", "booked_days", open_days.alias("correction_days"), "invalid_reason"
    )
