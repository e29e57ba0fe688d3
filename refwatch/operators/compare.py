"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, key: str, ignored: Collection[str] = (), kept: Collection[str] = ()) -> DataFrame:
    """One row per ``key`` that is in one table only, or whose rows differ.

    ``change`` is added, removed or changed, and ``changed_columns`` names the
    differing columns in their order, joined by commas.  For each column of
    ``kept``, ``<name>_before`` and ``<name>_after`` hold its values.  Both
    tables have one row per key.  Columns that only one of them has, and those
    of ``ignored``, are not compared.  Values compare exactly; nulls are equal.
    """
    compared = [c for c in after.columns if c in before.columns and c != key and c not in ignored]
    old = before.select(F.col(key).alias("_key"), F.struct(*compared).alias("_old"))
    new = after.select(key, F.struct(*compared).alias("_new"))
    both = new.join(old, F.col(key) == F.col("_key"), "full")
    is_new, is_gone = F.col("_old").isNull(), F.col("_new").isNull()
    differing = [F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in compared]
    return both.select(
        F.coalesce(key, "_key").alias(key),
        F.when(is_new, "added").when(is_gone, "removed").otherwise("changed").alias("change"),
        *[F.col(side)[c].alias(f"{c}_{name}") for c in kept for side, name in (("_old", "before"), ("_new", "after"))],
        F.when(is_new | is_gone, "").otherwise(F.concat_ws(",", *differing)).alias("changed_columns"),
    ).where((F.col("change") != "changed") | (F.col("changed_columns") != ""))
