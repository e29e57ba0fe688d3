"""One wide row per referral from the cleaned, localised and collapsed tables.

Plan shape: the member history, audit log and lead history are each
collapsed to one row per key before joining, so none of those joins can add
rows.  The lookups and transactions are grouped by key with a row count; a
referral that hits a key stored twice trips ``raise_error`` while the job
runs, which is exactly the case where a plain join would have multiplied
rows.  Leads are looked up for pairs of ids, whose categories then meet the
referrals in the join with the log.  Every other join sends whole referral rows
between executors, so the one that widens them most, with the members, comes
last.  No action runs when the plan is built.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refwatch.functions.text import pack_text, unpack_text
from refwatch.functions.times import resolve_zone, to_local
from refwatch.operators.collapse import best_log_per_referral, lead_first_touch, member_latest_snapshot
from refwatch.operators.joins import left_join
from refwatch.operators.localize import localize_member_expiry, localize_paid_transactions

FLAT_COLUMNS = (
    "referral_id",
    "referral_at",
    "referral_at_local",
    "updated_at_local",
    "referral_source",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referrer_id",
    "transaction_id",
    "referral_reward_id",
    "user_referral_status_id",
    "source_transaction_id",
    "reward_log_at_local",
    "is_reward_granted",
    "has_log",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "referrer_membership_expired",
    "referrer_membership_expired_local",
    "referrer_is_deleted",
    "referral_status",
    "num_reward_days",
    "transaction_status",
    "transaction_at",
    "transaction_at_local",
    "transaction_location",
    "transaction_type",
    "lead_source_category",
)

# Carried for downstream summaries but not part of the published wide row.
INTERNAL_COLUMNS = ("referrer_known",)

# Ids and hashes, which are packed while they travel through the joins.
_PACKED = {
    "user_referrals": ("referral_id", "referee_id", "referee_name", "referee_phone", "referrer_id", "transaction_id"),
    "user_referral_logs": ("user_referral_id", "source_transaction_id"),
    "user_logs": ("user_id", "name", "phone_number"),
    "lead_logs": ("lead_id",),
    "paid_transactions": ("transaction_id",),
}
_UNPACKED = (*_PACKED["user_referrals"], "source_transaction_id", "referrer_name", "referrer_phone_number")

GRAIN_ERROR = "a lookup or transaction key is stored more than once, so the joins would change the referral row count"


def member_profile(clean_members: DataFrame) -> DataFrame:
    """Per member: latest non-null attributes, zone of the latest row, and expiry of the latest localisable row."""
    localized = localize_member_expiry(clean_members)
    return member_latest_snapshot(
        localized,
        extra=[
            F.max_by("timezone_homeclub", "id").alias("referrer_zone"),
            F.max_by(
                "membership_expired_date", F.when(F.col("membership_expired_date_local").isNotNull(), F.col("id"))
            ).alias("referrer_membership_expired"),
        ],
    )


def _keyed(df: DataFrame, key: str, values: Mapping[str, str], prefix: str) -> DataFrame:
    """Group a lookup by key: one value per column plus the number of rows stored under the key."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{prefix}_key")).agg(
        *[F.first(src, ignorenulls=False).alias(dst) for src, dst in values.items()],
        F.count(F.lit(1)).alias(f"{prefix}_copies"),
    )


def _lead_categories(refs: DataFrame, clean_leads: DataFrame, key: Column) -> DataFrame:
    """Per referral key, a map from the ids of its leads to their first-touch categories."""
    leads = lead_first_touch(clean_leads).select(F.col("lead_id").alias("_lead_key"), F.col("source_category").alias("_category"))
    pairs = refs.select(key.alias("_categories_key"), "referee_id")
    found = pairs.join(leads.where("_category is not null"), F.col("referee_id") == F.col("_lead_key"))
    categories = F.map_from_entries(F.collect_set(F.struct("referee_id", "_category")))
    return found.groupBy("_categories_key").agg(categories.alias("_categories"))


def join_referral_tables(clean: Mapping[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """All left joins of the audit, with the per-lookup copy counts still present.

    ``keep`` names extra columns of the cleaned referrals (such as a stored
    order column) to carry through.
    """
    clean = {t: df.withColumns({c: pack_text(F.col(c)) for c in _PACKED.get(t, ())}) for t, df in clean.items()}
    refs = clean["user_referrals"]
    spread = F.col("referral_id")

    # Packed text is never empty, so referrals without an id have a key of their own, which no log row has.
    key = F.coalesce(F.col("referral_id"), F.lit(b""))

    df = left_join(refs, _lead_categories(refs, clean["lead_logs"], key), key, "_categories_key", spread)
    df = df.withColumn("lead_source_category", F.try_element_at("_categories", F.col("referee_id"))).drop("_categories")

    logs = best_log_per_referral(clean["user_referral_logs"]).select(
        F.col("user_referral_id").alias("_log_key"),
        "source_transaction_id",
        F.col("created_at").alias("_log_created_at"),
        "is_reward_granted",
    )
    df = left_join(df, logs, key, "_log_key", spread, matched_flag="has_log")

    txn = _keyed(
        localize_paid_transactions(clean["paid_transactions"]),
        "transaction_id",
        {
            "transaction_status": "transaction_status",
            "transaction_at": "transaction_at",
            "transaction_at_local": "transaction_at_local",
            "transaction_location": "transaction_location",
            "transaction_type": "transaction_type",
        },
        "txn",
    )
    df = left_join(df, txn, F.coalesce(F.col("transaction_id"), F.col("source_transaction_id")), "txn_key", spread)

    members = member_profile(clean["user_logs"]).select(
        F.col("user_id").alias("_member_id"),
        F.col("referrer_zone"),
        F.col("name").alias("referrer_name"),
        F.col("phone_number").alias("referrer_phone_number"),
        F.col("homeclub").alias("referrer_homeclub"),
        F.col("is_deleted").alias("referrer_is_deleted"),
        F.col("referrer_membership_expired"),
        F.col("membership_expired_date_local").alias("referrer_membership_expired_local"),
    )
    df = left_join(df, members, "referrer_id", "_member_id", spread, matched_flag="referrer_known")
    df = df.withColumn("_referrer_tz", resolve_zone("referrer_zone"))
    zone = F.col("_referrer_tz")
    df = df.withColumns(
        {
            "referral_at_local": to_local(F.col("referral_at"), zone),
            "updated_at_local": to_local(F.col("updated_at"), zone),
            "reward_log_at_local": to_local(F.col("_log_created_at"), zone),
        }
    )

    statuses = _keyed(clean["user_referral_statuses"], "id", {"description": "referral_status"}, "status")
    df = df.join(statuses, df["user_referral_status_id"] == statuses["status_key"], "left").drop("status_key")

    rewards = _keyed(clean["referral_rewards"], "id", {"num_reward_days": "num_reward_days"}, "reward")
    df = df.join(rewards, df["referral_reward_id"] == rewards["reward_key"], "left").drop("reward_key")
    df = df.withColumns({c: unpack_text(F.col(c)) for c in _UNPACKED})
    return df.select(*FLAT_COLUMNS, *INTERNAL_COLUMNS, "status_copies", "reward_copies", "txn_copies", *keep)


def joined_row_multiplier():
    """How many rows a plain join would have produced for each referral row."""
    return (
        F.coalesce(F.col("status_copies"), F.lit(1))
        * F.coalesce(F.col("reward_copies"), F.lit(1))
        * F.coalesce(F.col("txn_copies"), F.lit(1))
    )


def flatten_referrals(clean: Mapping[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Exactly one wide row per referral row; raises if a join would fan out."""
    joined = join_referral_tables(clean, keep)
    guarded = joined.where(F.when(joined_row_multiplier() > 1, F.raise_error(F.lit(GRAIN_ERROR))).otherwise(F.lit(True)))
    return guarded.select(*FLAT_COLUMNS, *INTERNAL_COLUMNS, *keep)


def report_grain(clean: Mapping[str, DataFrame]) -> DataFrame:
    """One row comparing referral rows, distinct referral ids and the rows a plain join yields.

    The collapsed join keeps one row per referral row, so a single aggregate
    over it counts the referrals, their distinct ids and, through each row's
    copy counts, the rows a plain join would have produced.  The job fails
    when the three differ.
    """
    joined = join_referral_tables(clean)
    counts = joined.agg(
        F.count(F.lit(1)).alias("referral_rows"),
        F.count_distinct("referral_id").alias("distinct_referrals"),
        F.coalesce(F.sum(joined_row_multiplier()), F.lit(0)).cast("bigint").alias("joined_rows"),
    )
    ok = (F.col("referral_rows") == F.col("distinct_referrals")) & (F.col("referral_rows") == F.col("joined_rows"))
    failure = F.raise_error(F.lit("the referral joins do not keep one row per referral"))
    return counts.select(
        "referral_rows",
        "distinct_referrals",
        "joined_rows",
        F.when(ok, F.lit(True)).otherwise(failure.cast("boolean")).alias("grain_ok"),
    )
