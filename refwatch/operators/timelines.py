"""Timelines of one key each: the state at a point in time, sessions, and running totals.

A key that holds a large share of all rows never meets in one task.  Its
timeline is cut into ranges of fixed length, each range is reduced to one row,
and only these rows are put in order per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
_MICROS = 1_000_000


def _range(at: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(at)) / (seconds * _MICROS))


def latest_before(
    rows: DataFrame, states: DataFrame, key: str, at: str, tie: str, columns: Sequence[str], range_seconds: int = DAY
) -> DataFrame:
    """``rows`` with ``columns`` of the latest state of the same ``key`` at or before ``at``.

    Both tables have the columns ``key`` and ``at``.  Of several states at one
    instant the one with the greatest ``tie`` counts.  Its nulls stay nulls.
    Rows without a key, a time or such a state get nulls; states without a key
    or a time never count.  Other columns of ``rows`` stay, also repeated rows.
    """
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    found = F.struct(*columns).alias("_state")
    asked = rows.where(known).select(key, at, F.struct(*rows.columns).alias("_row"))
    given = states.where(known).select(key, at, F.struct(F.col(at), F.col(tie)).alias("_order"), found)
    events = asked.unionByName(given, allowMissingColumns=True).withColumn("_range", _range(at, range_seconds))

    last = events.groupBy(key, "_range").agg(F.max_by("_state", "_order").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # States come before rows of the same instant.
    inside = Window.partitionBy(key, "_range").orderBy(at, F.col("_row").isNotNull(), "_order")
    reached = events.withColumn("_state", F.last("_state", ignorenulls=True).over(inside)).where("_row is not null")
    reached = reached.join(carried, [key, "_range"]).select("_row", F.coalesce("_state", "_carried").alias("_state"))
    matched = reached.select("_row.*", *[F.col("_state")[c].alias(c) for c in columns])
    return matched.unionByName(rows.where(~known), allowMissingColumns=True)


def sessions(df: DataFrame, key: str, at: str, gap_seconds: int, totals: Mapping[str, Column]) -> DataFrame:
    """``key, session_number, started_at, ended_at`` and ``totals``: a pause of over ``gap_seconds`` starts a new session.

    Two events less than a gap apart are always in one session, so all events
    of a range as long as the gap are one row before anything is put in order.
    ``totals`` are counts or sums.  Rows without a key or a time are left out.
    """
    events = df.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    stretches = events.groupBy(key, _range(at, gap_seconds).alias("_range")).agg(
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), *[total.alias(name) for name, total in totals.items()]
    )
    order = Window.partitionBy(key).orderBy("_range")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    is_first = F.coalesce(pause > gap_seconds * _MICROS, F.lit(True))
    numbered = stretches.withColumn("_first", is_first.cast("long")).withColumn("session_number", F.sum("_first").over(order))
    return numbered.groupBy(key, "session_number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(name).alias(name) for name in totals]
    )


def totals_before(df: DataFrame, key: str, at: str, order: Sequence[str], weights: Sequence[str], range_seconds: int = DAY) -> DataFrame:
    """Add ``<weight>_before``: the sum of each of ``weights`` over the earlier rows of the same ``key``.

    Rows are in order of ``at``, then of ``order``.
    """
    events = df.withColumn("_range", _range(at, range_seconds))
    sums = events.groupBy(key, "_range").agg(*[F.sum(w).alias(w) for w in weights])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(key, "_range", *[F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(f"_{w}") for w in weights])
    inside = Window.partitionBy(key, "_range").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, -1)
    running = events.select("*", *[F.coalesce(F.sum(w).over(inside), F.lit(0)).alias(f"{w}_before") for w in weights])
    joined = running.join(carried, [key, "_range"])
    return joined.select(*df.columns, *[(F.col(f"{w}_before") + F.col(f"_{w}")).alias(f"{w}_before") for w in weights])
