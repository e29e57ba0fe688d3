"""Business rules of the referral programme as named boolean columns.

Every check gets its null default before it is combined, so verdicts, flags
and reasons are never null.  Rules label rows; none removes a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refwatch.functions.text import strip_text

PENDING = "Menunggu"
SUCCESSFUL = "Berhasil"
FAILED = "Tidak Berhasil"

# The ten checks a successful referral must pass, in reporting order.
CHECKS = (
    "reward_positive",
    "status_successful",
    "has_transaction_id",
    "transaction_paid",
    "transaction_new",
    "transaction_after_referral",
    "same_local_month",
    "membership_active",
    "referrer_not_deleted",
    "reward_granted",
)

# The five documented fraud signals, raised independently of the verdict.
FRAUD_FLAGS = (
    "reward_without_success",
    "reward_without_transaction",
    "paid_without_reward",
    "success_without_reward",
    "transaction_before_referral",
)

SEMANTICS = ("documented", "literal")


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def referral_instant() -> Column:
    """R: the referral instant, only where it could be localised."""
    return F.when(F.col("referral_at_local").isNotNull(), F.col("referral_at"))


def transaction_instant() -> Column:
    """T: the transaction instant, only where it could be localised."""
    return F.when(F.col("transaction_at_local").isNotNull(), F.col("transaction_at"))


def _usable_id(c: Column) -> Column:
    s = strip_text(c)
    return _false_if_null(c.isNotNull() & (s != "") & (s != "nan"))


def check_columns(semantics: str = "documented") -> dict[str, Column]:
    """The ten checks over a flattened referral row.

    ``semantics="literal"`` reproduces two quirks of the original script:
    the transaction-id check ignores the audit log's transaction, and a
    referral without any log row counts as granted.
    """
    if semantics not in SEMANTICS:
        raise ValueError(f"semantics must be one of {SEMANTICS}")
    r, t = referral_instant(), transaction_instant()
    e = F.col("referrer_membership_expired")
    txn_key = F.col("transaction_id") if semantics == "literal" else F.coalesce("transaction_id", "source_transaction_id")
    granted = _false_if_null(F.col("is_reward_granted"))
    if semantics == "literal":
        granted = granted | ~F.col("has_log")
    rl, tl = F.col("referral_at_local"), F.col("transaction_at_local")
    return {
        "reward_positive": _false_if_null(F.col("num_reward_days") > 0),
        "status_successful": _false_if_null(F.col("referral_status") == SUCCESSFUL),
        "has_transaction_id": _usable_id(txn_key),
        "transaction_paid": _false_if_null(F.upper("transaction_status") == "PAID"),
        "transaction_new": _false_if_null(F.upper("transaction_type") == "NEW"),
        "transaction_after_referral": _false_if_null(t > r),
        "same_local_month": _false_if_null((F.year(tl) == F.year(rl)) & (F.month(tl) == F.month(rl))),
        "membership_active": e.isNull() | _false_if_null(e > r),
        "referrer_not_deleted": ~_false_if_null(F.col("referrer_is_deleted")),
        "reward_granted": granted,
    }


def with_checks(flat: DataFrame, semantics: str = "documented") -> DataFrame:
    """Add the ten check columns."""
    return flat.withColumns(check_columns(semantics))


def verdict_columns() -> dict[str, Column]:
    """condition_a (all ten checks), condition_b (unrewarded pending/failed) and the verdict.

    Needs the check columns.  An unknown or null status fails both conditions.
    """
    a = F.lit(True)
    for name in CHECKS:
        a = a & F.col(name)
    b = _false_if_null(F.col("referral_status").isin(PENDING, FAILED)) & ~F.col("reward_positive")
    return {"condition_a": a, "condition_b": b, "is_business_logic_valid": a | b}


def with_verdicts(checked: DataFrame) -> DataFrame:
    """Add condition_a, condition_b and is_business_logic_valid (sequentially, as they build on each other)."""
    cols = verdict_columns()
    return checked.withColumns({k: cols[k] for k in ("condition_a", "condition_b")}).withColumn(
        "is_business_logic_valid", F.col("condition_a") | F.col("condition_b")
    )


def invalid_reason_column() -> Column:
    """Ordered, '; '-joined messages explaining an invalid referral; '' for a valid one.

    Needs the check and verdict columns.  Null values print as empty text.
    """
    status = F.col("referral_status")
    r, t = referral_instant(), transaction_instant()
    success_msgs = F.concat_ws(
        "; ",
        F.when(~F.col("reward_positive"), F.lit("no reward value")),
        F.when(~F.col("has_transaction_id"), F.lit("no transaction id")),
        F.when(~F.col("transaction_paid"), F.concat(F.lit("txn_status="), F.coalesce(F.col("transaction_status"), F.lit("")))),
        F.when(~F.col("transaction_new"), F.concat(F.lit("txn_type="), F.coalesce(F.col("transaction_type"), F.lit("")))),
        F.when(t.isNotNull() & r.isNotNull() & (t <= r), F.lit("transaction before referral")),
        F.when(~F.col("reward_granted"), F.lit("reward not granted")),
    )
    msgs = (
        F.when(status == SUCCESSFUL, success_msgs)
        .when(status.isin(PENDING, FAILED), F.when(F.col("reward_positive"), F.lit("reward on pending/failed referral")).otherwise(F.lit("")))
        .otherwise(F.concat(F.lit("unknown status: "), F.coalesce(status, F.lit(""))))
    )
    return (
        F.when(F.col("is_business_logic_valid"), F.lit(""))
        .when(msgs == "", F.lit("multiple conditions"))
        .otherwise(msgs)
    )


def fraud_flag_columns() -> dict[str, Column]:
    """The five fraud signals; needs the check columns."""
    r, t = referral_instant(), transaction_instant()
    rp, ss = F.col("reward_positive"), F.col("status_successful")
    return {
        "reward_without_success": rp & ~ss,
        "reward_without_transaction": rp & ~F.col("has_transaction_id"),
        "paid_without_reward": ~rp & F.col("transaction_paid") & F.col("transaction_after_referral"),
        "success_without_reward": ss & ~rp,
        "transaction_before_referral": _false_if_null(t.isNotNull() & r.isNotNull() & (t < r)),
    }


def source_kind(source: Column) -> Column:
    """Category rule a cleaned source label falls under: Offline, Online, Lead or null."""
    return (
        F.when(source.contains("Draft Transaction"), F.lit("Offline"))
        .when(source.contains("User Sign Up"), F.lit("Online"))
        .when(source.contains("Lead"), F.lit("Lead"))
    )


def source_category(source: Column, lead_category: Column) -> Column:
    """Referral channel: Offline, Online, the lead's own category (or Unknown), else null."""
    kind = source_kind(source)
    return F.when(kind == "Lead", F.coalesce(lead_category, F.lit("Unknown"))).otherwise(kind)


def evaluate(flat: DataFrame, semantics: str = "documented") -> DataFrame:
    """Flattened referrals with checks, verdicts, reason, fraud flags and source category."""
    df = with_verdicts(with_checks(flat, semantics))
    return df.withColumns(
        {
            "invalid_reason": invalid_reason_column(),
            "referral_source_category": source_category(F.col("referral_source"), F.col("lead_source_category")),
            **fraud_flag_columns(),
        }
    )
