"""Writing the report and round-tripping the raw tables through CSV."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from refwatch.functions.text import pack_text, unpack_text
from refwatch.functions.tokens import nullify_tokens
from refwatch.operators.report import REPORT_COLUMNS, in_row_order
from refwatch.plans.context import ReferralData
from refwatch.session import new_run_dir, prepare_session
from refwatch.sources.csv import CSV_READ_OPTIONS, write_csv
from refwatch.sources.schemas import REFERRAL_TABLES, TABLE_SCHEMAS, csv_file_name
from refwatch.sources.tables import read_table


def publish_report(report: DataFrame, spark: SparkSession, output_dir: str | None, name: str) -> DataFrame:
    """Compute the report once into a Parquet table, export it as CSV, and return the table.

    The table sits in ``output_dir`` (default: a fresh folder under the
    session's shared checkpoint folder).  Writing it cuts the lineage, so the
    CSV export and every later read reuse one computation.
    """
    out = output_dir or new_run_dir(spark, name)
    table_path = os.path.join(out, "table")
    report.write.mode("errorifexists").option("compression", "zstd").parquet(table_path)
    stored = in_row_order(spark.read.parquet(table_path))
    write_csv(stored, os.path.join(out, "csv"))
    return stored


def read_report_csv(spark: SparkSession, path: str, columns=REPORT_COLUMNS) -> DataFrame:
    """Read report CSV files back as text; an empty field is empty text."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def referral_report_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the audit report as CSV and return exactly what a reader of the files sees.

    The report is sorted as it is computed: sorting samples the rows first, but
    that repeats only what follows the last join's shuffle, and no copy of the
    report has to be stored.
    """
    prepare_session(spark)
    out = output_dir or new_run_dir(spark, "referral_report_csv")
    csv_path = os.path.join(out, "csv")
    write_csv(in_row_order(ReferralData(spark, data_dir).report(ordered=False)), csv_path)
    return read_report_csv(spark, csv_path)


def _residual(paired: DataFrame, side: str, other: str, cols: list[str], texts: list[str], key: str) -> DataFrame:
    """Row groups of ``side`` left over after pairing identical rows, with their occurrence span in the key.

    Groups of one key are laid end to end in the order of all columns; a
    group of ``n`` copies covers occurrences [lo, lo + n).
    """
    left = paired.withColumn("_n", F.col(side) - F.col(other)).where("_n > 0")
    left = left.withColumns({c: unpack_text(F.col(c)) for c in texts}).select(*cols, "_n")
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return left.withColumn("_lo", F.coalesce(F.sum("_n").over(w), F.lit(0))).withColumn("_hi", F.col("_lo") + F.col("_n"))


def _roundtrip_counts(stored: DataFrame, read: DataFrame, table: str) -> DataFrame:
    """Rows read and cells that differ between a stored table and its re-read copy.

    Identical rows of both sides are counted together first, in one shuffle
    and with ids and hashes packed, so copies of one row (however many) never
    meet in one task.  When every group is as large on both sides, that one
    pass is the answer; otherwise the rows left over are lined up by key and
    occurrence, and their cells compared.
    """
    cols = stored.columns
    key = cols[0]
    texts = [f.name for f in stored.schema.fields if isinstance(f.dataType, StringType)]
    both = stored.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_r")).unionByName(
        read.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_r"))
    )
    both = both.withColumns({c: pack_text(F.col(c)) for c in texts})
    paired = both.groupBy(*cols).agg(F.sum("_s").alias("_s"), F.sum("_r").alias("_r"))
    totals = paired.agg(
        F.coalesce(F.sum("_r"), F.lit(0)).alias("rows_read"), F.count_if(F.col("_s") != F.col("_r")).alias("differing_groups")
    ).collect()[0]
    if totals["differing_groups"] == 0:
        # Every row came back as stored: one pass settles it.
        return paired.sparkSession.createDataFrame(
            [(table, totals["rows_read"], len(read.columns), 0)],
            "table_name string, rows_read bigint, columns_read bigint, mismatched_values bigint",
        )
    rows_read = paired.agg(F.coalesce(F.sum("_r"), F.lit(0)).alias("_v"), F.lit("rows").alias("_part"))

    left = _residual(paired, "_s", "_r", cols, texts, key)
    right = _residual(paired, "_r", "_s", cols, texts, key)
    left = left.select(*[F.col(c).alias(f"s_{c}") for c in cols], *[F.col(c).alias(f"s{c}") for c in ("_n", "_lo", "_hi")])
    right = right.select(*[F.col(c).alias(f"r_{c}") for c in cols], *[F.col(c).alias(f"r{c}") for c in ("_n", "_lo", "_hi")])
    overlap = left.join(
        right,
        left[f"s_{key}"].eqNullSafe(right[f"r_{key}"]) & (left["s_lo"] < right["r_hi"]) & (right["r_lo"] < left["s_hi"]),
    )
    diffs: Column = reduce(
        lambda acc, c: acc + (~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))).cast("long"), cols, F.lit(0).cast("long")
    )
    span = F.least("s_hi", "r_hi") - F.greatest("s_lo", "r_lo")
    lined_up = overlap.agg(F.coalesce(F.sum(span * diffs), F.lit(0)).alias("_v"), F.lit("cells").alias("_part"))
    left_keys = left.groupBy(F.col(f"s_{key}").alias("_k")).agg(F.sum("s_n").alias("_a"))
    right_keys = right.groupBy(F.col(f"r_{key}").alias("_k2")).agg(F.sum("r_n").alias("_b"))
    unpaired = left_keys.join(right_keys, left_keys["_k"].eqNullSafe(right_keys["_k2"]), "full").agg(
        (F.coalesce(F.sum(F.abs(F.coalesce("_a", F.lit(0)) - F.coalesce("_b", F.lit(0)))), F.lit(0)) * len(cols)).alias("_v"),
        F.lit("cells").alias("_part"),
    )
    parts = rows_read.unionByName(lined_up).unionByName(unpaired)
    return parts.agg(
        F.lit(table).alias("table_name"),
        F.sum(F.when(F.col("_part") == "rows", F.col("_v"))).cast("bigint").alias("rows_read"),
        F.lit(len(read.columns)).cast("bigint").alias("columns_read"),
        F.sum(F.when(F.col("_part") == "cells", F.col("_v"))).cast("bigint").alias("mismatched_values"),
    )


def csv_ingest_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the seven tables as CSV, read them back by declared schema, and count lost cells.

    Each table goes to ``<table>.csv`` (``lead_log.csv`` for leads) with a
    header.  Reading binds columns by header name, turns null tokens into
    nulls and casts integer columns.  ``mismatched_values`` compares every
    cell with the stored table after null tokens become nulls on both sides.
    """
    prepare_session(spark)
    out = output_dir or new_run_dir(spark, "csv_ingest")
    parts = []
    for table in REFERRAL_TABLES:
        stored = read_table(spark, data_dir, table)
        write_csv(stored, os.path.join(out, csv_file_name(table)))
    for table in REFERRAL_TABLES:
        stored = nullify_tokens(read_table(spark, data_dir, table))
        read = read_table(spark, out, table, fmt="csv")
        parts.append(_roundtrip_counts(stored, read.select(*TABLE_SCHEMAS[table].fieldNames()), table))
    return reduce(DataFrame.unionByName, parts)
