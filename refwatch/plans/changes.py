"""Comparing two runs of the audit, so that reviewers read only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.text import unpack_text
from refwatch.operators.compare import table_changes
from refwatch.operators.report import pack_hashes
from refwatch.plans.context import ReferralData

# Row numbers of a report shift when referrals are added, without a change to the referral.
_ROW_NUMBER = "referral_details_id"
_VERDICT = "is_business_logic_valid"


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Referrals that two audit reports, stored or fresh, do not show alike, with both verdicts and the columns that differ."""
    before, after = pack_hashes(before), pack_hashes(after)
    changes = table_changes(before, after, "referral_id", ignored=(_ROW_NUMBER,), kept=(_VERDICT,))
    return changes.select(
        unpack_text(F.col("referral_id")).alias("referral_id"),
        "change",
        F.col(f"{_VERDICT}_before").alias("valid_before"),
        F.col(f"{_VERDICT}_after").alias("valid_after"),
        "changed_columns",
    )


def audit_report_changes(spark: SparkSession, earlier_dir: str, data_dir: str) -> DataFrame:
    """``report_changes`` between the audits of an earlier and a later state of the tables."""
    earlier, later = (ReferralData(spark, folder).report(ordered=False) for folder in (earlier_dir, data_dir))
    return report_changes(earlier, later)
