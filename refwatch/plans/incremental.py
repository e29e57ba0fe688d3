"""Incremental audit: keep a stored report current by recomputing only changed referrals.

The target folder holds numbered versions ``v=<n>/`` with the report and
one input fingerprint per referral; a version counts once its commit
marker exists.  A run fingerprints the current inputs, recomputes the
referrals whose fingerprint is new or different, keeps the other stored
rows, and writes the next version.  A run that stops before its marker is
simply redone: it rewrites the same version from the same committed state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from refwatch.functions.text import pack_text, unpack_text
from refwatch.operators import collapse
from refwatch.operators.enrich import flatten_referrals
from refwatch.operators.joins import left_join
from refwatch.operators.report import REPORT_COLUMNS, format_report, in_row_order
from refwatch.operators.rules import evaluate
from refwatch.plans.context import ReferralData
from refwatch.session import new_run_dir

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed_versions(spark: SparkSession, target: str) -> list[int]:
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
            versions.append(int(name[2:]))
    return sorted(versions)


def _commit(spark: SparkSession, version_dir: str) -> None:
    fs, p, jvm = _fs(spark, version_dir)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, _MARKER), True).close()


def _row_hash(df: DataFrame, cols: list[str]) -> Column:
    """Hash of a row's values; JSON keeps field names, so nulls in different columns differ."""
    return F.xxhash64(F.to_json(F.struct(*[df[c] for c in cols])))


def _keyed_hash(df: DataFrame, key: str, alias: str) -> DataFrame:
    """One hash per key, of the sum of the row hashes and the number of rows; unlike an exclusive or, a sum tells equal rows apart from none."""
    total = F.sum(_row_hash(df, df.columns).cast("decimal(38,0)"))
    packed = pack_text(F.col(key)) if df.schema[key].dataType == StringType() else F.col(key)
    return df.groupBy(packed.alias(f"_{alias}_key")).agg(F.xxhash64(total, F.count(F.lit(1))).alias(f"_{alias}"))


def input_fingerprints(data: ReferralData) -> DataFrame:
    """(referral_id, fingerprint): a hash of every input row that can change a referral's report row.

    Only keys and hashes travel through the joins, and both joins by referral come one after the other.
    """
    raw = data.raw
    refs = raw["user_referrals"]
    keys = ("referral_id", "referrer_id", "referee_id", "transaction_id")
    spread = F.col("referral_id")
    df = refs.select(
        *[pack_text(F.col(c)).alias(c) for c in keys],
        "user_referral_status_id",
        "referral_reward_id",
        _row_hash(refs, refs.columns).alias("_own"),
    )
    df = left_join(df, _keyed_hash(raw["user_logs"], "user_id", "member"), "referrer_id", "_member_key", spread).drop("referrer_id")
    df = left_join(df, _keyed_hash(raw["lead_logs"], "lead_id", "lead"), "referee_id", "_lead_key", spread).drop("referee_id")
    df = left_join(df, _keyed_hash(raw["user_referral_logs"], "user_referral_id", "log"), "referral_id", "_log_key", spread)
    packed = {c: pack_text(F.col(c)) for c in ("user_referral_id", "source_transaction_id")}
    best = collapse.best_log_per_referral(data.clean["user_referral_logs"].withColumns(packed)).select(
        F.col("user_referral_id").alias("_best_key"), F.col("source_transaction_id").alias("_log_txn")
    )
    df = left_join(df, best, "referral_id", "_best_key", spread)
    df = left_join(
        df,
        _keyed_hash(raw["paid_transactions"], "transaction_id", "txn"),
        F.coalesce(F.col("transaction_id"), F.col("_log_txn")),
        "_txn_key",
        spread,
    )
    status = _keyed_hash(raw["user_referral_statuses"], "id", "status")
    df = df.join(status, df["user_referral_status_id"] == status["_status_key"], "left")
    reward = _keyed_hash(raw["referral_rewards"], "id", "reward")
    df = df.join(reward, df["referral_reward_id"] == reward["_reward_key"], "left")
    parts = [F.coalesce(F.col(f"_{part}"), F.lit(0)) for part in ("own", "log", "member", "lead", "txn", "status", "reward")]
    return df.select(unpack_text(F.col("referral_id")).alias("referral_id"), F.xxhash64(*parts).alias("fingerprint"))


def incremental_referral_audit(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Bring the report in ``target_dir`` up to date with the tables in ``data_dir``; return it.

    Without a target a fresh one is started, which equals the full audit.
    Stored rows keep their ``referral_details_id``; new referrals get ids
    above every stored one, in stored order.
    """
    data = ReferralData(spark, data_dir)
    target = target_dir or new_run_dir(spark, "incremental_audit")
    versions = _committed_versions(spark, target)
    version_dir = os.path.join(target, f"v={(versions[-1] + 1) if versions else 1}")
    stored_fingerprints = os.path.join(version_dir, "fingerprints")
    input_fingerprints(data).write.mode("overwrite").parquet(stored_fingerprints)
    fingerprints = spark.read.parquet(stored_fingerprints)
    tables = data.clean | {"user_referrals": data.numbered_referrals}

    if versions:
        prev = os.path.join(target, f"v={versions[-1]}")
        old_report = spark.read.parquet(os.path.join(prev, "report"))
        old_fp = spark.read.parquet(os.path.join(prev, "fingerprints"))
        changed = fingerprints.join(old_fp, ["referral_id", "fingerprint"], "left_anti").select("referral_id")
        kept = old_report.join(fingerprints.select("referral_id"), "referral_id", "left_semi").join(
            changed, "referral_id", "left_anti"
        )
        top = old_report.agg(F.max("referral_details_id")).first()[0] or 0
        old_ids = old_report.select("referral_id", F.col("referral_details_id").alias("_old_id"))
        tables["user_referrals"] = tables["user_referrals"].join(changed, "referral_id", "left_semi")
    else:
        kept = None
        top = 0
        old_ids = None

    fresh = evaluate(flatten_referrals(tables, keep=("referral_details_id",)))
    if old_ids is not None:
        fresh = fresh.join(old_ids, "referral_id", "left").withColumn(
            "referral_details_id",
            F.coalesce(F.col("_old_id"), F.col("referral_details_id") + F.lit(top)).cast("bigint"),
        )
    rows = format_report(fresh, ordered=False).select(*REPORT_COLUMNS)
    merged = rows if kept is None else kept.select(*REPORT_COLUMNS).unionByName(rows)

    merged.write.mode("overwrite").parquet(os.path.join(version_dir, "report"))
    _commit(spark, version_dir)
    return in_row_order(spark.read.parquet(os.path.join(version_dir, "report")))
