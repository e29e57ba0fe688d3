"""When things happened: the state of leads at their referral, and sessions of log activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.operators.joins import left_join
from refwatch.operators.timelines import latest_before, sessions
from refwatch.plans.context import ReferralData

SESSION_GAP_SECONDS = 12 * 3600


def lead_state_at_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot of each referred lead at the time of the referral, to find leads who had converted before."""
    data = ReferralData(spark, data_dir)
    leads = data.clean["lead_logs"].select(
        F.col("lead_id").alias("referee_id"),
        F.col("created_at").alias("referral_at"),
        F.col("id").alias("snapshot_id"),
        F.col("created_at").alias("snapshot_at"),
        F.col("current_status").alias("lead_status"),
        F.col("source_category").alias("lead_category"),
        F.col("preferred_location").alias("lead_location"),
    )
    known = leads.where("referee_id is not null").select(F.col("referee_id").alias("_lead")).distinct()
    referrals = data.clean["user_referrals"].select("referral_id", "referral_at", "referee_id")
    referrals = left_join(referrals, known, "referee_id", "_lead", F.col("referral_id"), matched_flag="is_known_lead")
    state = ["snapshot_id", "snapshot_at", "lead_status", "lead_category", "lead_location"]
    return latest_before(referrals, leads, "referee_id", "referral_at", "snapshot_id", state).select(
        "referral_id", "referral_at", "referee_id", "is_known_lead", *state
    )


def referral_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of log activity per referral, to tell retry storms from ordinary processing."""
    totals = {"events": F.count("*"), "granted_events": F.count_if("is_reward_granted")}
    logs = ReferralData(spark, data_dir).clean["user_referral_logs"]
    return sessions(logs, "user_referral_id", "created_at", SESSION_GAP_SECONDS, totals)
