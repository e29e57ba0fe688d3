"""Left joins against tables that hold one row per key.

A third of some referral keys are null.  A plain shuffled join hashes every
null key to one partition; here each null key is replaced, for partitioning
only, by a distinct spread value and an extra condition keeps it from ever
matching, so null rows spread evenly and still come out unmatched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTNER_KEY = "_partner_key"


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str | Column,
    right_key: str,
    spread: Column,
    matched_flag: str | None = None,
) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` ON left_key = right_key; null keys never match.

    ``right`` must have at most one row per ``right_key`` (the callers
    aggregate first).  ``spread`` is any per-row text of ``left`` that is
    rarely equal across rows, such as its primary key.  ``matched_flag``
    names an optional boolean column telling whether a partner was found.
    The right key column itself is dropped from the result.
    """
    key = F.col(left_key) if isinstance(left_key, str) else left_key
    rhs = right.withColumnRenamed(right_key, _PARTNER_KEY)
    if matched_flag:
        rhs = rhs.withColumn(matched_flag, F.lit(True))
    # The key stays an expression: as a column of its own it would travel with every row.
    kind = left.select(key.alias(_PARTNER_KEY)).schema[_PARTNER_KEY].dataType
    spread_key = F.when(key.isNull(), F.concat(F.lit("\u0000").cast(kind), spread)).otherwise(key)
    joined = left.join(rhs, (spread_key == F.col(_PARTNER_KEY)) & key.isNotNull(), "left").drop(_PARTNER_KEY)
    if matched_flag:
        joined = joined.withColumn(matched_flag, F.coalesce(F.col(matched_flag), F.lit(False)))
    return joined
