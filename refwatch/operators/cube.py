"""Combinations of attribute values that cover enough rows, without counting all the others."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refwatch.session import shared_dir


def frequent_combinations(counts: DataFrame, attributes: Sequence[str], weight: str, least: int) -> DataFrame:
    """``attributes`` and the sums of all other columns, for every combination whose ``weight`` reaches ``least``.

    A combination fixes the values of any of the attributes and is null in the
    others; a row with a null is covered only by combinations that leave the
    attribute open.  The attributes are taken up one by one.  What is too rare
    with some of them stays so with more, so only the combinations that reach
    ``least`` are extended.  Each row is covered by a limited number of these,
    which bounds how many there are, whatever the number of rows.
    """
    sums = [c for c in counts.columns if c not in attributes]
    shared_dir(counts.sparkSession)
    covered = counts.groupBy(*attributes).agg(*[F.sum(c).alias(c) for c in sums])
    fixed: list[str] = []
    for attribute in attributes:
        name = f"_{attribute}"
        options = F.array_distinct(F.array(F.lit(None), F.col(attribute)))
        covered = covered.select("*", F.explode(options).alias(name)).checkpoint()
        fixed.append(name)
        frequent = covered.groupBy(*fixed).agg(F.sum(weight).alias("_n")).where(F.col("_n") >= least).select(*[F.col(c).alias(f"{c}_") for c in fixed])
        covered = covered.join(F.broadcast(frequent), reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in fixed]), "left_semi")
    totals = covered.groupBy(*fixed).agg(*[F.sum(c).alias(c) for c in sums])
    return totals.where(F.col(weight) >= least).select(*[F.col(f"_{a}").alias(a) for a in attributes], *sums)
