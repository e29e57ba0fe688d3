"""Shared, lazily built stages of the referral jobs.

A ``ReferralData`` holds one job's view of the seven tables: raw, cleaned,
joined and evaluated.  Stages are plain lazy DataFrames built on first use,
so a job pays only for the stages it touches and Catalyst prunes columns and
pushes filters through all of them down to the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from refwatch.operators.clean import CLEANERS
from refwatch.operators.enrich import flatten_referrals
from refwatch.operators.report import add_row_id, format_report
from refwatch.operators.rules import evaluate
from refwatch.session import prepare_session
from refwatch.sources.schemas import REFERRAL_TABLES
from refwatch.sources.tables import ORDER_COLUMN, load_tables, read_table


class ReferralData:
    """The referral tables of one folder and the audit stages built from them."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir
        self.fmt = fmt

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        """The seven raw tables with declared types; a missing table is an error."""
        return load_tables(self.spark, self.data_dir, REFERRAL_TABLES, fmt=self.fmt, on_missing="error")

    def raw_ordered(self, table: str) -> DataFrame:
        """A raw table with its stored-order column."""
        return read_table(self.spark, self.data_dir, table, fmt=self.fmt, with_order=True)

    @cached_property
    def clean(self) -> dict[str, DataFrame]:
        return {name: CLEANERS[name](df) for name, df in self.raw.items()}

    @cached_property
    def numbered_referrals(self) -> DataFrame:
        """Cleaned referrals with ``referral_details_id`` 1..N in stored order."""
        refs = CLEANERS["user_referrals"](self.raw_ordered("user_referrals"))
        return add_row_id(refs, ORDER_COLUMN).drop(ORDER_COLUMN)

    @cached_property
    def flat(self) -> DataFrame:
        """One wide row per referral (flatten_referrals)."""
        return flatten_referrals(self.clean)

    @cached_property
    def flat_numbered(self) -> DataFrame:
        tables = dict(self.clean)
        tables["user_referrals"] = self.numbered_referrals
        return flatten_referrals(tables, keep=("referral_details_id",))

    def evaluated(self, semantics: str = "documented", numbered: bool = False) -> DataFrame:
        """Flattened referrals with checks, verdicts, reasons, flags and category."""
        return evaluate(self.flat_numbered if numbered else self.flat, semantics)

    def report(self, semantics: str = "documented", with_reason: bool = False, ordered: bool = True) -> DataFrame:
        """The 22-column report (plus ``invalid_reason`` when asked), ordered by row id unless told otherwise."""
        extra = ("invalid_reason",) if with_reason else ()
        return format_report(self.evaluated(semantics, numbered=True), extra, ordered=ordered)

