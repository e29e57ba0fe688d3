"""Where to look first: combinations full of invalid referrals, and days unlike their weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.functions.times import resolve_zone, to_local
from refwatch.operators.cube import frequent_combinations
from refwatch.operators.enrich import member_profile
from refwatch.plans.context import ReferralData
from refwatch.plans.profiling import materialize

HOTSPOT_ATTRIBUTES = (
    "referral_source_category",
    "referrer_homeclub",
    "referral_status",
    "num_reward_days",
    "transaction_status",
    "transaction_type",
    "transaction_location",
)
HOTSPOT_PERCENT = 1
# A day is unusual if it is so many times further from its median than days usually are, or than one referral.
UNUSUAL = 4


def invalid_referral_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute combinations that cover at least ``HOTSPOT_PERCENT`` of all invalid referrals, with their share of all covered."""
    report = ReferralData(spark, data_dir).report(ordered=False)
    counts = report.groupBy(*HOTSPOT_ATTRIBUTES).agg(
        F.count("*").alias("referrals"), F.count_if(~F.col("is_business_logic_valid")).alias("invalid_referrals")
    )
    counts = materialize(spark, counts, "attribute_counts")
    invalid = counts.agg(F.sum("invalid_referrals")).first()[0] or 0
    least = max(-(-invalid * HOTSPOT_PERCENT // 100), 1)
    found = frequent_combinations(counts, HOTSPOT_ATTRIBUTES, "invalid_referrals", least)
    return found.withColumn("invalid_share", F.col("invalid_referrals") / F.col("referrals"))


def unusual_club_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals per home club and local day against the median of the same weekday.

    Referrals are counted per day first, so what the exact medians put in
    order is one row per week, however many referrals a club has.
    """
    data = ReferralData(spark, data_dir)
    members = member_profile(data.clean["user_logs"]).select(
        F.col("user_id").alias("referrer_id"), "homeclub", resolve_zone("referrer_zone").alias("_zone")
    )
    referrals = data.clean["user_referrals"].select("referrer_id", "referral_at").join(members, "referrer_id")
    day = F.to_date(to_local(F.col("referral_at"), F.col("_zone"))).alias("referral_date")
    days = referrals.select("homeclub", day).dropna().groupBy("homeclub", "referral_date").agg(F.count("*").alias("referrals"))
    peers = Window.partitionBy("homeclub", F.dayofweek("referral_date"))
    days = days.withColumn("usual_referrals", F.median("referrals").over(peers))
    distance = F.abs(F.col("referrals") - F.col("usual_referrals"))
    days = days.withColumn("_distance", distance).withColumn("usual_deviation", F.median("_distance").over(peers))
    is_unusual = F.col("_distance") > UNUSUAL * F.greatest("usual_deviation", F.lit(1.0))
    return days.select("homeclub", "referral_date", "referrals", "usual_referrals", "usual_deviation", is_unusual.alias("is_unusual"))
