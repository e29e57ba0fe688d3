"""Documentation jobs measured on the data: dictionary, contract checks, rule and table summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.operators.report import REPORT_COLUMNS, format_report
from refwatch.operators.rules import CHECKS, FRAUD_FLAGS
from refwatch.plans.context import ReferralData
from refwatch.plans.profiling import materialize
from refwatch.sources.schemas import REFERRAL_TABLES, TABLE_DESCRIPTIONS

# Business description and documented constraint of each report column.
REPORT_DOCS: dict[str, tuple[str, str]] = {
    "referral_details_id": ("Row number of the referral in the report, following the stored order of referrals.", "Not null, unique, starts at 1 and has no gaps."),
    "referral_id": ("Identifier of the referral.", "Not blank; 32 letters or digits."),
    "referral_source": ("Channel through which the referral was made.", "One of Draft Transaction, User Sign Up or Lead."),
    "referral_source_category": ("Derived channel: Offline for draft transactions, Online for sign-ups, the lead's own category for leads.", "Not blank; Unknown when a lead has no category."),
    "referral_at": ("When the referral was made, on the referring member's home-club clock.", "yyyy-MM-dd HH:mm:ss, or blank when the time or zone is unknown."),
    "referrer_id": ("Member who made the referral.", "Hash, or blank when no referrer is recorded."),
    "referrer_name": ("Latest known name of the referring member.", "Hash, or blank."),
    "referrer_phone_number": ("Latest known phone number of the referring member.", "Hash, or blank."),
    "referrer_homeclub": ("Latest known home club of the referring member.", "Upper-case club code, or blank."),
    "referee_id": ("Person who was referred; for lead referrals the lead's id.", "Blank unless the source is Lead."),
    "referee_name": ("Name of the referred person.", "Hash, or blank."),
    "referee_phone": ("Phone number of the referred person.", "Hash, or blank."),
    "referral_status": ("Workflow status of the referral: Menunggu (pending), Berhasil (successful) or Tidak Berhasil (failed).", "One of the three statuses."),
    "num_reward_days": ("Number of free membership days offered as reward.", "Whole days; 0 when there is no reward."),
    "transaction_id": ("Purchase recorded on the referral itself.", "Blank when the referral records no transaction."),
    "transaction_status": ("Status of the linked purchase.", "Blank when no transaction is linked."),
    "transaction_at": ("When the linked purchase happened, on the clock of the purchase's zone.", "yyyy-MM-dd HH:mm:ss, or blank."),
    "transaction_location": ("Club where the linked purchase happened.", "Upper-case club code, or blank."),
    "transaction_type": ("Whether the linked purchase is a new membership or a rejoin.", "New or Rejoin, or blank."),
    "updated_at": ("Last change of the referral, on the referring member's home-club clock.", "yyyy-MM-dd HH:mm:ss; expected for every referral."),
    "reward_granted_at": ("Time of the audit-log event chosen for the referral, on the referring member's clock.", "yyyy-MM-dd HH:mm:ss; blank unless a reward was granted."),
    "is_business_logic_valid": ("Whether the referral follows the programme's rules: a clean success, or an unrewarded pending or failed referral.", "True or False, never blank."),
}

_TIME_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _csv_text(c: Column, kind: str) -> Column:
    if kind == "boolean":
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report column with type, a real example value, description and notes.

    The example is the column's first non-empty value in row-id order, found
    by one aggregate over the report; the dictionary is written as a table.
    """
    report = ReferralData(spark, data_dir).report(ordered=False)
    kinds = {f.name: f.dataType.simpleString() for f in report.schema.fields}
    firsts = report.agg(
        *[
            F.min_by(_csv_text(F.col(c), kinds[c]), F.when(_csv_text(F.col(c), kinds[c]) != "", F.col("referral_details_id"))).alias(c)
            for c in REPORT_COLUMNS
        ]
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("column_position"),
            F.lit(c).alias("column_name"),
            F.lit(kinds[c]).alias("data_type"),
            F.coalesce(F.col(c), F.lit("")).alias("example_value"),
            F.lit(REPORT_DOCS[c][0]).alias("description"),
            F.lit(REPORT_DOCS[c][1]).alias("notes"),
        )
        for i, c in enumerate(REPORT_COLUMNS)
    ]
    return materialize(spark, firsts.select(F.inline(F.array(*rows))), "data_dictionary").orderBy("column_position")


def _violation_counts(report: DataFrame) -> dict[str, Column]:
    def blank(c: str) -> Column:
        return F.col(c) == ""

    def bad_time(c: str) -> Column:
        return ~blank(c) & ~F.col(c).rlike(_TIME_FORMAT)

    def not_upper(c: str) -> Column:
        return ~blank(c) & (F.col(c) != F.upper(F.col(c)))

    txn_cols = ("transaction_status", "transaction_at", "transaction_location", "transaction_type")
    any_txn = F.lit(False)
    for c in txn_cols:
        any_txn = any_txn | ~blank(c)
    return {
        "referral_id_shape": ~F.col("referral_id").rlike(r"^[A-Za-z0-9]{32}$"),
        "source_allowed": ~F.col("referral_source").isin("Draft Transaction", "User Sign Up", "Lead"),
        "category_not_blank": blank("referral_source_category"),
        "referral_at_format": bad_time("referral_at"),
        "transaction_at_format": bad_time("transaction_at"),
        "updated_at_format": bad_time("updated_at"),
        "reward_granted_at_format": bad_time("reward_granted_at"),
        "updated_at_not_blank": blank("updated_at"),
        "homeclub_upper": not_upper("referrer_homeclub"),
        "location_upper": not_upper("transaction_location"),
        "referee_only_for_lead": ~blank("referee_id") & (F.col("referral_source") != "Lead"),
        "status_allowed": ~F.col("referral_status").isin("Menunggu", "Berhasil", "Tidak Berhasil"),
        "txn_type_allowed": ~blank("transaction_type") & ~F.col("transaction_type").isin("New", "Rejoin"),
        "txn_blank_without_id": blank("transaction_id") & any_txn,
        "granted_at_without_grant": ~blank("reward_granted_at") & ~F.coalesce(F.col("is_reward_granted"), F.lit(False)),
    }


def report_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of report rows breaking each documented column constraint."""
    data = ReferralData(spark, data_dir)
    report = format_report(data.evaluated(numbered=True), extra=("is_reward_granted",), ordered=False)
    report = materialize(spark, report, "report_for_constraints")
    checks = _violation_counts(report)
    per_row = report.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    per_row = per_row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("constraint_name"), F.col(n).alias("violations")) for n in checks]))
    )
    ids = report.groupBy("referral_details_id").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_dups"),
        F.min("referral_details_id").alias("_least"),
    )
    id_row = ids.select(
        F.lit("id_unique").alias("constraint_name"),
        (F.col("_dups") + F.when(F.coalesce(F.col("_least"), F.lit(1)) != 1, F.lit(1)).otherwise(F.lit(0))).alias("violations"),
    )
    return id_row.unionByName(per_row).select("constraint_name", F.col("violations").cast("bigint"))


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals matched by each validity condition and fraud rule, with their share."""
    ev = ReferralData(spark, data_dir).evaluated()
    rules = ("condition_a", "condition_b", *FRAUD_FLAGS)
    agg = ev.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(r)).alias(r) for r in rules])
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("matched_referrals"), F.col("_total").alias("_total")) for r in rules]
    return agg.select(F.inline(F.array(*rows))).select(
        "rule",
        F.col("matched_referrals").cast("bigint"),
        F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.col("matched_referrals") / F.col("_total")).alias("share"),
    )


def check_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among successful referrals, how many fail each check, and how many fail only that check."""
    ev = ReferralData(spark, data_dir).evaluated().where(F.col("referral_status") == "Berhasil")
    failures = sum((~F.col(c)).cast("int") for c in CHECKS)
    ev = ev.withColumn("_failures", failures)
    agg = ev.agg(
        *[F.count_if(~F.col(c)).alias(f"f_{c}") for c in CHECKS],
        *[F.count_if(~F.col(c) & (F.col("_failures") == 1)).alias(f"o_{c}") for c in CHECKS],
    )
    rows = [
        F.struct(
            F.lit(c).alias("check_name"),
            F.lit(i + 1).cast("int").alias("check_order"),
            F.col(f"f_{c}").cast("bigint").alias("failing_rows"),
            F.col(f"o_{c}").cast("bigint").alias("only_failure"),
        )
        for i, c in enumerate(CHECKS)
    ]
    return agg.select(F.inline(F.array(*rows)))


def source_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source table with its measured size, key count and documentation."""
    data = ReferralData(spark, data_dir)
    parts = []
    for name in REFERRAL_TABLES:
        df = data.raw[name]
        key = df.columns[0]
        desc, keys = TABLE_DESCRIPTIONS[name]
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(df.columns)).cast("bigint").alias("column_count"),
                F.count_distinct(key).alias("distinct_keys"),
                F.lit(desc).alias("description"),
                F.lit(keys).alias("key_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_reason_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each single reason message with the number of invalid referrals giving it, ranked."""
    ev = ReferralData(spark, data_dir).evaluated().where(~F.col("is_business_logic_valid"))
    msgs = ev.select("referral_id", F.explode(F.array_distinct(F.split(F.col("invalid_reason"), "; "))).alias("message"))
    counts = msgs.groupBy("message").agg(F.count(F.lit(1)).alias("referrals"))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("referrals"))).cast("int"))
    return ranked.select("message", "referrals", "rank")


def fraud_flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals per combination of the five fraud flags, split by verdict."""
    ev = ReferralData(spark, data_dir).evaluated()
    raised = sum(F.col(f).cast("int") for f in FRAUD_FLAGS)
    return ev.groupBy(*FRAUD_FLAGS).agg(
        F.first(raised).cast("int").alias("flags_raised"),
        F.count_if("is_business_logic_valid").cast("bigint").alias("valid_referrals"),
        F.count_if(~F.col("is_business_logic_valid")).cast("bigint").alias("invalid_referrals"),
    )
