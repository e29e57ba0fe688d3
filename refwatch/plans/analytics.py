"""Analytical jobs on top of the audit: rankings, lags, funnels, cubes and activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.functions.times import resolve_zone, to_local
from refwatch.operators import collapse, localize
from refwatch.operators.joins import left_join
from refwatch.operators.rules import FRAUD_FLAGS, SUCCESSFUL, referral_instant, transaction_instant
from refwatch.operators.windows import previous_non_null, running_max_before, trailing_count
from refwatch.plans.audit import transaction_links
from refwatch.plans.context import ReferralData

_MICROS_PER_HOUR = 3_600_000_000.0
_DAY_SECONDS = 86_400

# Distinct counts that may be estimated use HyperLogLog sketches with 2^16
# registers: about 0.4% relative error, and exact in practice for small
# counts, where the sketch still holds its distinct hashes as a list.
HLL_LG_K = 16


def approx_distinct(c: Column) -> Column:
    """Estimated number of distinct non-null values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / _MICROS_PER_HOUR


def top_referrers_by_reward_days(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per home club, the members with the most reward days from referrals passing all checks."""
    ev = ReferralData(spark, data_dir).evaluated()
    per_referrer = (
        ev.where(F.col("condition_a") & F.col("referrer_id").isNotNull())
        .groupBy(F.col("referrer_homeclub").alias("homeclub"), "referrer_id")
        .agg(F.sum("num_reward_days").alias("reward_days"), F.count(F.lit(1)).alias("referrals"))
    )
    w = Window.partitionBy("homeclub").orderBy(F.desc("reward_days"), F.desc("referrals"), F.asc("referrer_id"))
    ranked = per_referrer.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "homeclub", F.col("rank").cast("int"), "referrer_id", F.col("reward_days").cast("double"), "referrals"
    )


def shared_transaction_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions claimed by two or more referrals.

    Referrals are counted first, so only those of shared transactions are looked up and listed.
    """
    data = ReferralData(spark, data_dir)
    links = transaction_links(data).where(F.col("transaction_key").isNotNull())
    shared = links.groupBy("transaction_key").agg(F.count(F.lit(1)).alias("_claims")).where(F.col("_claims") >= 2)
    links = links.join(shared, "transaction_key", "left_semi")
    statuses = data.clean["user_referral_statuses"].select(F.col("id").alias("_sid"), F.col("description").alias("_status"))
    refs = data.clean["user_referrals"].select(F.col("referral_id").alias("_rid"), "user_referral_status_id")
    refs = refs.join(statuses, refs["user_referral_status_id"] == statuses["_sid"], "left")
    df = links.join(refs, links["referral_id"] == refs["_rid"], "left")
    groups = df.groupBy("transaction_key").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(F.col("_status") == SUCCESSFUL).alias("successful_referrals"),
        F.bool_or("matched").alias("matched"),
        F.array_sort(F.collect_list("referral_id")).alias("referral_ids"),
    )
    return groups.select(
        "transaction_key", "referrals", F.col("successful_referrals").cast("bigint"), "matched", "referral_ids"
    )


def repeated_referee_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referee phones used on several referrals or already belonging to a member."""
    data = ReferralData(spark, data_dir)
    phones = (
        data.clean["user_referrals"]
        .where(F.col("referee_phone").isNotNull())
        .groupBy("referee_phone")
        .agg(F.count(F.lit(1)).alias("referrals"), F.count_distinct("referrer_id").alias("distinct_referrers"))
    )
    members = (
        data.clean["user_logs"].where(F.col("phone_number").isNotNull()).select(F.col("phone_number").alias("_p")).distinct()
    )
    df = left_join(phones, members, "referee_phone", "_p", spread=F.col("referee_phone"), matched_flag="is_member_phone")
    return df.where((F.col("referrals") >= 2) | F.col("is_member_phone")).select(
        "referee_phone", "referrals", F.col("distinct_referrers").cast("bigint"), "is_member_phone"
    )


def member_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each member's name, phone, club and zone change across snapshots (nulls skipped).

    Each snapshot is compared with the member's latest earlier non-null
    value of the attribute, found in id ranges so that a member with a huge
    history is never sorted in one task.
    """
    members = ReferralData(spark, data_dir).clean["user_logs"]
    attrs = {"name": "name_changes", "phone_number": "phone_changes", "homeclub": "club_changes", "timezone_homeclub": "zone_changes"}
    prior = previous_non_null(members.select("user_id", "id", "is_deleted", *attrs), "user_id", "id", list(attrs))
    flagged = prior.select(
        "user_id",
        "is_deleted",
        *[
            (F.col(c).isNotNull() & F.col(f"prev_{c}").isNotNull() & (F.col(c) != F.col(f"prev_{c}"))).cast("int").alias(out)
            for c, out in attrs.items()
        ],
    )
    return flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.sum(out).cast("bigint").alias(out) for out in attrs.values()],
        F.coalesce(F.bool_or("is_deleted"), F.lit(False)).alias("ever_deleted"),
    )


def _lags(data: ReferralData) -> DataFrame:
    ev = data.evaluated()
    r, t = referral_instant(), transaction_instant()
    return ev.where(r.isNotNull() & t.isNotNull()).select(
        "referral_source_category", _hours(t, r).alias("lag_hours")
    )


def transaction_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from referral to linked transaction per referral channel."""
    lags = _lags(ReferralData(spark, data_dir))
    return lags.groupBy("referral_source_category").agg(
        F.count(F.lit(1)).alias("linked_referrals"),
        F.min("lag_hours").alias("min_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.count_if(F.col("lag_hours") < 0).cast("bigint").alias("negative_lags"),
    )


def transaction_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail delays per channel from mergeable quantile summaries (rank error 1/10000)."""
    lags = _lags(ReferralData(spark, data_dir))
    q = lags.groupBy("referral_source_category").agg(
        F.count(F.lit(1)).alias("linked_referrals"),
        F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], 10000).alias("_q"),
    )
    return q.select(
        "referral_source_category",
        "linked_referrals",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )


def referral_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit-log activity behind each referral; referrals without logs show zeros."""
    data = ReferralData(spark, data_dir)
    logs = data.clean["user_referral_logs"].groupBy(F.col("user_referral_id").alias("_key")).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(F.col("is_reward_granted")).alias("granted_rows"),
        F.count_distinct("source_transaction_id").alias("distinct_source_transactions"),
        F.min("created_at").alias("first_log_at"),
        F.max("created_at").alias("last_log_at"),
    )
    refs = data.clean["user_referrals"].select("referral_id")
    df = left_join(refs, logs, "referral_id", "_key", spread=F.col("referral_id"))
    return df.select(
        "referral_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("log_rows", "granted_rows", "distinct_source_transactions")],
        "first_log_at",
        "last_log_at",
    )


def late_arriving_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events recorded more than a day after a later event had already arrived (id order)."""
    logs = ReferralData(spark, data_dir).clean["user_referral_logs"].select("id", "user_referral_id", "created_at")
    seen = running_max_before(logs, "id", "created_at", "seen_max")
    late = seen.where(F.col("created_at").isNotNull() & (F.col("seen_max") > F.col("created_at") + F.expr("INTERVAL 24 HOURS")))
    return late.select("id", "user_referral_id", "created_at", _hours(F.col("seen_max"), F.col("created_at")).alias("lateness_hours"))


def logs_before_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events dated before the referral they belong to."""
    data = ReferralData(spark, data_dir)
    logs = data.clean["user_referral_logs"].where(F.col("created_at").isNotNull()).select("id", "user_referral_id", "created_at")
    refs = data.clean["user_referrals"].where(F.col("referral_at").isNotNull()).select(
        F.col("referral_id").alias("user_referral_id"), "referral_at"
    )
    df = logs.join(refs, "user_referral_id").where(F.col("created_at") < F.col("referral_at"))
    return df.select("id", "user_referral_id", "created_at", "referral_at", _hours(F.col("referral_at"), F.col("created_at")).alias("hours_before"))


def lead_conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-touch lead category: leads, referred leads, and leads with successful or clean referrals."""
    data = ReferralData(spark, data_dir)
    leads = collapse.lead_first_touch(data.clean["lead_logs"]).select("lead_id", "source_category")
    per_lead = (
        data.evaluated()
        .where(F.col("referee_id").isNotNull())
        .groupBy(F.col("referee_id").alias("_lead"))
        .agg(
            F.bool_or(F.col("referral_status") == SUCCESSFUL).alias("_success"),
            F.bool_or("condition_a").alias("_clean"),
        )
    )
    df = left_join(leads, per_lead, "lead_id", "_lead", spread=F.col("lead_id"), matched_flag="_referred")
    return df.groupBy("source_category").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("_referred").cast("bigint").alias("referred_leads"),
        F.count_if(F.coalesce("_success", F.lit(False))).cast("bigint").alias("successful_leads"),
        F.count_if(F.coalesce("_clean", F.lit(False))).cast("bigint").alias("clean_success_leads"),
    )


def referrer_burst_windows(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """For every referral, the same referrer's referrals in the preceding seven days (inclusive)."""
    refs = (
        ReferralData(spark, data_dir)
        .clean["user_referrals"]
        .where(F.col("referrer_id").isNotNull() & F.col("referral_at").isNotNull())
        .select("referral_id", "referrer_id", "referral_at")
    )
    counted = trailing_count(refs, "referral_id", "referrer_id", "referral_at", days * _DAY_SECONDS)
    return counted.select("referral_id", "referrer_id", "referral_at", F.col("window_count").cast("bigint").alias("referrals_7d"))


def approx_distinct_referees_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct referee phones per referrer home club and local month."""
    data = ReferralData(spark, data_dir)
    members = data.clean["user_logs"]
    zones = localize.member_zone_lookup(members)
    local = localize.localize_referrals(data.clean["user_referrals"], zones).select("referral_id", "referrer_id", "referral_at_local")
    clubs = collapse.member_latest_snapshot(localize.localize_member_expiry(members)).select(
        F.col("user_id").alias("_m"), F.col("homeclub")
    )
    phones = data.clean["user_referrals"].select(F.col("referral_id").alias("_r"), "referee_phone")
    df = left_join(local, clubs, "referrer_id", "_m", spread=F.col("referral_id"))
    df = df.join(phones, df["referral_id"] == phones["_r"], "left")
    return df.groupBy("homeclub", F.date_format("referral_at_local", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("referrals"),
        approx_distinct(F.col("referee_phone")).cast("bigint").alias("distinct_referee_phones"),
    )


def sample_invalid_referrals(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of invalid referrals with their reasons.

    Each referral is kept when a seeded hash of its id falls below the
    fraction, so the draw is independent per referral and the same seed
    gives the same sample however the data is partitioned.
    """
    ev = ReferralData(spark, data_dir).evaluated().where(~F.col("is_business_logic_valid"))
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("referral_id")), F.lit(scale)) < F.lit(int(fraction * scale))
    return ev.where(draw).select("referral_id", "invalid_reason")


def daily_referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals per local day through transaction, payment, success and validity."""
    ev = ReferralData(spark, data_dir).evaluated()
    return ev.groupBy(F.to_date("referral_at_local").alias("referral_date")).agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if("has_transaction_id").cast("bigint").alias("with_transaction"),
        F.count_if("transaction_paid").cast("bigint").alias("paid"),
        F.count_if("status_successful").cast("bigint").alias("successful"),
        F.count_if("is_business_logic_valid").cast("bigint").alias("valid"),
    )


def granted_rewards_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals the audit log marks as granted although they are not valid successes."""
    ev = ReferralData(spark, data_dir).evaluated()
    return ev.where(F.coalesce(F.col("is_reward_granted"), F.lit(False)) & ~F.col("condition_a")).select(
        "referral_id", "referral_status", "num_reward_days", "is_business_logic_valid", "invalid_reason"
    )


def _any_flag() -> Column:
    out = F.lit(False)
    for f in FRAUD_FLAGS:
        out = out | F.col(f)
    return out


def _positive_days() -> Column:
    return F.coalesce(F.sum(F.when(F.col("num_reward_days") > 0, F.col("num_reward_days"))), F.lit(0.0)).cast("double")


def referrer_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referring member: referrals, verdicts, fraud signals and reward days."""
    ev = ReferralData(spark, data_dir).evaluated().where(F.col("referrer_id").isNotNull())
    return ev.groupBy("referrer_id").agg(
        F.bool_or("referrer_known").alias("referrer_known"),
        F.count(F.lit(1)).alias("referrals"),
        F.count_if("is_business_logic_valid").cast("bigint").alias("valid_referrals"),
        F.count_if(~F.col("is_business_logic_valid")).cast("bigint").alias("invalid_referrals"),
        F.count_if(_any_flag()).cast("bigint").alias("flagged_referrals"),
        _positive_days().alias("reward_days"),
    )


def club_monthly_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals, successes, valid rows and reward days per club and local month, with subtotals."""
    ev = ReferralData(spark, data_dir).evaluated().select(
        F.col("referrer_homeclub").alias("homeclub"),
        F.date_format("referral_at_local", "yyyy-MM").alias("month"),
        "referral_status",
        "is_business_logic_valid",
        "num_reward_days",
    )
    rolled = ev.rollup("homeclub", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(F.col("referral_status") == SUCCESSFUL).cast("bigint").alias("successful"),
        F.count_if("is_business_logic_valid").cast("bigint").alias("valid"),
        _positive_days().alias("reward_days"),
    )
    level = F.when(F.col("_gid") == 0, F.lit("club_month")).when(F.col("_gid") == 1, F.lit("club")).otherwise(F.lit("all"))
    return rolled.select(level.alias("level"), "homeclub", "month", "referrals", "successful", "valid", "reward_days")


def status_reward_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral status crossed with reward days, with every subtotal (grouping_level 0..3)."""
    data = ReferralData(spark, data_dir)
    refs = data.clean["user_referrals"].select("user_referral_status_id", "referral_reward_id")
    statuses = data.clean["user_referral_statuses"].select(F.col("id").alias("_sid"), F.col("description").alias("referral_status"))
    rewards = data.clean["referral_rewards"].select(F.col("id").alias("_rw"), "num_reward_days")
    df = refs.join(statuses, refs["user_referral_status_id"] == statuses["_sid"], "left").join(
        rewards, refs["referral_reward_id"] == rewards["_rw"], "left"
    )
    cube = df.cube("referral_status", "num_reward_days").agg(
        F.grouping_id().cast("int").alias("grouping_level"), F.count(F.lit(1)).alias("referrals")
    )
    return cube.select("grouping_level", "referral_status", "num_reward_days", "referrals")


def referral_log_local_times(data: ReferralData) -> DataFrame:
    """Log rows with their referral's zone resolved (used by streaming jobs and tests)."""
    zones = localize.member_zone_lookup(data.clean["user_logs"])
    refs = localize.localize_referrals(data.clean["user_referrals"], zones).select(F.col("referral_id").alias("_rid"), "referrer_zone")
    logs = left_join(data.clean["user_referral_logs"], refs, "user_referral_id", "_rid", spread=F.col("id").cast("string"))
    return logs.withColumn("created_at_local", to_local(F.col("created_at"), resolve_zone("referrer_zone")))
