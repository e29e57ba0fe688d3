"""Loading the referral tables with declared types."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from refwatch.sources.csv import csv_columns, read_csv_table, typed_by_values
from refwatch.sources.schemas import REFERRAL_TABLES, TABLE_SCHEMAS, csv_file_name

# Name of the optional column holding each row's stored position: a struct of
# (file path, position within the file) that sorts files by name, then rows.
ORDER_COLUMN = "_stored_order"


def _path(data_dir: str, table: str, fmt: str) -> str:
    name = csv_file_name(table) if fmt == "csv" else f"{table}.{fmt}"
    return os.path.join(data_dir, name)


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    fmt: str = "parquet",
    with_order: bool = False,
) -> DataFrame:
    """Read one referral table with its declared schema.

    ``with_order`` adds ``ORDER_COLUMN`` so that jobs which depend on stored
    order (row numbering, samples) can sort without a single-task scan.
    A missing file raises Spark's path-not-found error naming the file.
    """
    schema = TABLE_SCHEMAS[table]
    path = _path(data_dir, table, fmt)
    if fmt == "csv":
        return read_csv_table(spark, path, schema, with_order=with_order)
    df = spark.read.schema(schema).format(fmt).load(path)
    return _with_order(df) if with_order else df


def _with_order(df: DataFrame) -> DataFrame:
    position = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("pos"))
    return df.select("*", position.alias(ORDER_COLUMN))


def _is_missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error)


def read_any_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """A table of any columns from ``<table>.parquet`` or ``<table>.csv``, with its stored order; None without a file."""
    try:
        return _with_order(spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")))
    except AnalysisException as error:
        if not _is_missing_path(error):
            raise
    path = os.path.join(data_dir, f"{table}.csv")
    try:
        names = csv_columns(spark, path)
    except AnalysisException as error:
        if not _is_missing_path(error):
            raise
        return None
    schema = StructType([StructField(name, StringType()) for name in names])
    return typed_by_values(read_csv_table(spark, path, schema, with_order=True))


def load_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = REFERRAL_TABLES,
    fmt: str = "parquet",
    on_missing: str = "error",
    with_order: bool = False,
) -> dict[str, DataFrame]:
    """Load a name -> DataFrame catalog of the referral tables.

    ``on_missing="error"`` (the audit) stops at the first missing table;
    ``"skip"`` (the profiler) leaves it out of the catalog.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    catalog: dict[str, DataFrame] = {}
    for table in tables:
        try:
            catalog[table] = read_table(spark, data_dir, table, fmt=fmt, with_order=with_order)
        except AnalysisException as exc:
            if on_missing == "skip" and _is_missing_path(exc):
                continue
            raise
    return catalog
