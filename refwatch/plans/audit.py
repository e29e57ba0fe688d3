"""Audit jobs: cleaning, localisation, collapsing, joining, rules and the report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet file per referral table, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.text import pack_text, unpack_text
from refwatch.functions.times import resolve_zone, to_local
from refwatch.operators import collapse, localize
from refwatch.operators.enrich import FLAT_COLUMNS, report_grain
from refwatch.operators.joins import left_join
from refwatch.operators.report import in_row_order
from refwatch.operators.rules import CHECKS, FAILED, FRAUD_FLAGS, PENDING, source_category
from refwatch.plans.context import ReferralData
from refwatch.sources.csv import csv_columns
from refwatch.sources.schemas import csv_file_name


def _clean(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ReferralData(spark, data_dir).clean[table]


def clean_user_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals typed: null tokens to null, UTC instants, title-cased source."""
    return _clean(spark, data_dir, "user_referrals")


def clean_user_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit log typed: event instants and reward flags."""
    return _clean(spark, data_dir, "user_referral_logs")


def clean_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member snapshots typed: expiry instants, deleted flags, stripped zones."""
    return _clean(spark, data_dir, "user_logs")


def clean_lead_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead snapshots typed and tidied; repeated rows stay."""
    return _clean(spark, data_dir, "lead_logs")


def clean_paid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions typed and tidied, milliseconds kept."""
    return _clean(spark, data_dir, "paid_transactions")


def clean_referral_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward lookup typed, with ``num_reward_days`` read from the reward text."""
    return _clean(spark, data_dir, "referral_rewards")


def clean_user_referral_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status lookup with normalised labels."""
    return _clean(spark, data_dir, "user_referral_statuses")


def localize_paid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's wall-clock time in the zone recorded on it."""
    txn = localize.localize_paid_transactions(_clean(spark, data_dir, "paid_transactions"))
    return txn.select("transaction_id", "transaction_at", "timezone_transaction", "transaction_at_local")


def localize_member_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member snapshot's expiry on its home club's clock."""
    members = localize.localize_member_expiry(_clean(spark, data_dir, "user_logs"))
    return members.select(
        "id", "user_id", "membership_expired_date", "timezone_homeclub", "membership_expired_date_local"
    )


def localize_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead snapshot's creation time in the lead's own zone."""
    leads = localize.localize_lead_times(_clean(spark, data_dir, "lead_logs"))
    return leads.select("id", "lead_id", "created_at", "timezone_location", "created_at_local")


def member_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's zone text from their latest snapshot."""
    return localize.member_zone_lookup(_clean(spark, data_dir, "user_logs"))


def _localized_referrals(data: ReferralData) -> DataFrame:
    zones = localize.member_zone_lookup(data.clean["user_logs"])
    return localize.localize_referrals(data.clean["user_referrals"], zones)


def localize_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral and update times on the referring member's home-club clock."""
    return _localized_referrals(ReferralData(spark, data_dir))


def localize_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audit-log event time in the zone of the referral's referring member."""
    data = ReferralData(spark, data_dir)
    return localize.localize_referral_logs(data.clean["user_referral_logs"], _localized_referrals(data))


def best_log_per_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit-log row per referral key, each column from its best non-null row.

    The log is collapsed on UTC times first; all rows of a key share one zone,
    so the best local time is the best instant localised once per key.
    """
    data = ReferralData(spark, data_dir)
    best = collapse.best_log_per_referral(data.clean["user_referral_logs"])
    zones = _localized_referrals(data).select(F.col("referral_id").alias("_rid"), "referrer_zone")
    joined = left_join(best, zones, "user_referral_id", "_rid", spread=F.col("user_referral_id"))
    return joined.select(
        "user_referral_id",
        "source_transaction_id",
        "created_at",
        to_local(F.col("created_at"), resolve_zone("referrer_zone")).alias("created_at_local"),
        "is_reward_granted",
        "log_rows",
    )


def member_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known value of each member attribute."""
    members = localize.localize_member_expiry(_clean(spark, data_dir, "user_logs"))
    return collapse.member_latest_snapshot(members).select("user_id", *collapse.MEMBER_ATTRIBUTES, "snapshot_count")


def lead_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest known value of each lead attribute."""
    return collapse.lead_first_touch(_clean(spark, data_dir, "lead_logs")).select(
        "lead_id", *collapse.LEAD_ATTRIBUTES, "snapshot_count"
    )


def flatten_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per referral; the job fails if a join would change the row count."""
    return ReferralData(spark, data_dir).flat.select(*FLAT_COLUMNS)


def check_report_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral rows, distinct ids and plain-join rows; fails unless all three agree."""
    return report_grain(ReferralData(spark, data_dir).clean)


def packed_transaction_links(data: ReferralData) -> DataFrame:
    """referral_id, transaction_key, key_source, matched; both ids as ``pack_text`` makes them."""

    def packed(df: DataFrame, *ids: str) -> DataFrame:
        return df.withColumns({c: pack_text(F.col(c)) for c in ids})

    refs = packed(data.clean["user_referrals"].select("referral_id", "transaction_id"), "referral_id", "transaction_id")
    logs = packed(data.clean["user_referral_logs"], "user_referral_id", "source_transaction_id")
    best = collapse.best_log_per_referral(logs).select(
        F.col("user_referral_id").alias("_log_key"), "source_transaction_id"
    )
    df = left_join(refs, best, "referral_id", "_log_key", spread=F.col("referral_id"))
    df = df.select(
        "referral_id",
        F.coalesce("transaction_id", "source_transaction_id").alias("transaction_key"),
        F.when(F.col("transaction_id").isNotNull(), F.lit("referral"))
        .when(F.col("source_transaction_id").isNotNull(), F.lit("log"))
        .alias("key_source"),
    )
    known = data.raw["paid_transactions"].where(F.col("transaction_id").isNotNull()).select(
        pack_text(F.col("transaction_id")).alias("_txn")
    ).distinct()
    df = left_join(df, known, "transaction_key", "_txn", spread=F.col("referral_id"), matched_flag="matched")
    return df.select("referral_id", "transaction_key", "key_source", "matched")


def transaction_links(data: ReferralData) -> DataFrame:
    """referral_id, transaction_key, key_source, matched."""
    return packed_transaction_links(data).withColumns({c: unpack_text(F.col(c)) for c in ("referral_id", "transaction_key")})


def referral_transaction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which transaction each referral points to: its own id, else its best log row's."""
    return transaction_links(ReferralData(spark, data_dir))


def referral_source_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referral's channel: Offline, Online, the lead's category or Unknown, else null."""
    data = ReferralData(spark, data_dir)
    refs = data.clean["user_referrals"].select("referral_id", "referral_source", "referee_id")
    leads = collapse.lead_first_touch(data.clean["lead_logs"]).select(
        F.col("lead_id").alias("_lead"), F.col("source_category").alias("lead_source_category")
    )
    df = left_join(refs, leads, "referee_id", "_lead", spread=F.col("referral_id"))
    return df.select(
        "referral_id",
        "referral_source",
        source_category(F.col("referral_source"), F.col("lead_source_category")).alias("referral_source_category"),
    )


def successful_referral_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten checks of a successful referral as non-null flags, for every referral."""
    return ReferralData(spark, data_dir).evaluated().select("referral_id", *CHECKS)


def referral_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """condition_a, condition_b and is_business_logic_valid per referral."""
    return ReferralData(spark, data_dir).evaluated().select(
        "referral_id", "condition_a", "condition_b", "is_business_logic_valid"
    )


def invalid_referral_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered reasons for every invalid referral; '' for valid ones."""
    return ReferralData(spark, data_dir).evaluated().select("referral_id", "is_business_logic_valid", "invalid_reason")


def fraud_signal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five fraud signals per referral, independent of the verdict."""
    return ReferralData(spark, data_dir).evaluated().select("referral_id", *FRAUD_FLAGS)


def rewarded_unsuccessful_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending or failed referrals that carry a positive reward."""
    data = ReferralData(spark, data_dir)
    refs = data.clean["user_referrals"].select("referral_id", "user_referral_status_id", "referral_reward_id")
    statuses = data.clean["user_referral_statuses"].select(
        F.col("id").alias("_sid"), F.col("description").alias("referral_status")
    )
    rewards = data.clean["referral_rewards"].select(F.col("id").alias("_rwid"), "num_reward_days")
    df = refs.join(statuses, refs["user_referral_status_id"] == statuses["_sid"]).join(
        rewards, refs["referral_reward_id"] == rewards["_rwid"]
    )
    return df.where(F.col("referral_status").isin(PENDING, FAILED) & (F.col("num_reward_days") > 0)).select(
        "referral_id", "referral_status", "referral_reward_id", "num_reward_days"
    )


def referral_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole audit: seven raw tables in, the 22-column report out (also written as CSV)."""
    from refwatch.plans.exports import publish_report

    return publish_report(ReferralData(spark, data_dir).report(ordered=False), spark, output_dir, "referral_audit")


def referral_audit_from_csv(spark: SparkSession, export_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole audit on seven CSV exports, in which columns may come in any order.

    An export of the referrals without the referees' names or phones gives a
    report without these columns.
    """
    from refwatch.plans.exports import publish_report

    present = csv_columns(spark, f"{export_dir.rstrip('/')}/{csv_file_name('user_referrals')}")
    report = ReferralData(spark, export_dir, fmt="csv").report(ordered=False)
    missing = [name for name in ("referee_name", "referee_phone") if name not in present]
    return publish_report(report.drop(*missing), spark, output_dir, "referral_audit_from_csv")


def referral_audit_literal(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The audit with the original script's literal handling of missing transaction ids and log rows."""
    from refwatch.plans.exports import publish_report

    return publish_report(
        ReferralData(spark, data_dir).report(semantics="literal", ordered=False), spark, output_dir, "referral_audit_literal"
    )


def referral_report_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report plus the opt-in ``invalid_reason`` column, stored once and returned in row-id order."""
    from refwatch.plans.profiling import materialize

    report = ReferralData(spark, data_dir).report(with_reason=True, ordered=False)
    return in_row_order(materialize(spark, report, "referral_report_with_reasons"))
