"""Referral verdicts kept current while referrals and their audit-log events stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from refwatch.operators.clean import CLEANERS
from refwatch.operators.enrich import flatten_referrals
from refwatch.operators.rules import evaluate
from refwatch.session import prepare_session
from refwatch.sources.files import path_kind
from refwatch.sources.schemas import TABLE_SCHEMAS
from refwatch.sources.tables import read_table
from refwatch.streaming.jobs import _run
from refwatch.streaming.sources import table_stream
from refwatch.streaming.upsert import BATCH_COLUMN, UpsertTable

VERDICT_COLUMNS = ("referral_id", "condition_a", "condition_b", "is_business_logic_valid", "invalid_reason")
VERDICT_SCHEMA = StructType(
    [
        StructField("referral_id", StringType(), True),
        StructField("condition_a", BooleanType(), True),
        StructField("condition_b", BooleanType(), True),
        StructField("is_business_logic_valid", BooleanType(), True),
        StructField("invalid_reason", StringType(), True),
    ]
)
STATIC_TABLES = ("user_logs", "lead_logs", "paid_transactions", "user_referral_statuses", "referral_rewards")


def _seen(spark: SparkSession, path: str, table: str, upto: int) -> DataFrame:
    schema = StructType([*TABLE_SCHEMAS[table].fields, StructField(BATCH_COLUMN, LongType(), True)])
    return spark.read.schema(schema).parquet(path).where(F.col(BATCH_COLUMN) <= upto).drop(BATCH_COLUMN)


def stream_referral_verdicts(
    spark: SparkSession,
    source: str,
    static_dir: str,
    output_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert verdicts and reasons by referral_id as referrals and log events arrive.

    ``source`` streams ``user_referrals`` and ``user_referral_logs``;
    ``static_dir`` holds the other five tables as they stand.  Each batch
    records what it received, then re-judges exactly the referrals it
    touched (new referrals and referrals with new log events) from
    everything received so far, so a late log event re-opens its referral.
    """
    prepare_session(spark)
    refs = table_stream(spark, source, "user_referrals", files_per_trigger).withColumn("_kind", F.lit("referral"))
    logs = table_stream(spark, source, "user_referral_logs", files_per_trigger).withColumn("_kind", F.lit("log"))
    events = refs.unionByName(logs, allowMissingColumns=True)

    seen_refs = os.path.join(output_dir, "received", "user_referrals")
    seen_logs = os.path.join(output_dir, "received", "user_referral_logs")
    static = {t: read_table(spark, static_dir, t) for t in STATIC_TABLES}
    verdicts = UpsertTable(os.path.join(output_dir, "verdicts"), ("referral_id",), VERDICT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ref_rows = batch.where(F.col("_kind") == "referral").select(*TABLE_SCHEMAS["user_referrals"].fieldNames())
        log_rows = batch.where(F.col("_kind") == "log").select(*TABLE_SCHEMAS["user_referral_logs"].fieldNames())
        ref_rows.write.mode("overwrite").parquet(os.path.join(seen_refs, f"{BATCH_COLUMN}={batch_id}"))
        log_rows.write.mode("overwrite").parquet(os.path.join(seen_logs, f"{BATCH_COLUMN}={batch_id}"))
        touched = (
            batch.select(F.coalesce(F.col("referral_id"), F.col("user_referral_id")).alias("_touched"))
            .where(F.col("_touched").isNotNull())
            .distinct()
        )
        all_refs = _seen(spark, seen_refs, "user_referrals", batch_id)
        all_logs = _seen(spark, seen_logs, "user_referral_logs", batch_id)
        raw = dict(static)
        raw["user_referrals"] = all_refs.join(touched, all_refs["referral_id"] == touched["_touched"], "left_semi")
        raw["user_referral_logs"] = all_logs.join(
            touched, all_logs["user_referral_id"] == touched["_touched"], "left_semi"
        )
        clean = {name: CLEANERS[name](df) for name, df in raw.items()}
        verdicts.write_batch(evaluate(flatten_referrals(clean)).select(*VERDICT_COLUMNS), batch_id)

    _run(events, output_dir, handle, mode="append", name="verdicts")
    if path_kind(spark, verdicts.path) is None:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    return verdicts.current(spark)
