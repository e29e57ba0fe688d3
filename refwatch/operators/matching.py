"""Pairing requests with later offers, first come, first served, each used once.

Per key, requests in order of time each take the earliest unused offer from
their own time on, within a limit.  In order of offers this is a queue: an
offer goes to the request that has waited longest, unless its time ran out.

Let the requests of a key be numbered by time.  When an offer comes,
``expired`` requests are too old and ``opened`` ones were made.  If the queue
has come to request ``next``, the offer serves request ``max(next, expired)``
if that is below ``opened``.  So each offer moves the queue by a function that
keeps a number between two limits.  Such functions combine to one of the same
kind, which lets long queues be cut: each part becomes one pair of limits, the
limits give the state in which every part starts, and all parts run at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refwatch.operators.timelines import totals_before

# Offers of one key that are played through at once.
PART = 4096
_NO_LIMIT = 1 << 60


def _kept_within(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _values_before(starts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.Series:
    """The number before each step that keeps it between a low and a high limit, from a start on."""

    def play(value: int, low: list[int], high: list[int]) -> list[int]:
        values = []
        for at_least, at_most in zip(low, high, strict=True):
            values.append(value)
            value = min(max(value, at_least), at_most)
        return values

    return pd.Series([play(*run) for run in zip(starts, lows, highs, strict=True)], dtype=object)


def _played(runs: DataFrame, start: Column, steps: str) -> Column:
    """The steps of each run, as ``at`` with the number before each as ``value``."""
    values = _values_before(start, F.col(f"{steps}.low"), F.col(f"{steps}.high"))
    return F.explode(F.arrays_zip(F.col(steps).alias("at"), values.alias("value")))


def match_in_order(requests: DataFrame, offers: DataFrame, key: str, at: str, within_seconds: int, part: int = PART) -> DataFrame:
    """``request, offer``: the pairs of ids that are matched.

    ``requests`` has the columns ``key``, ``at`` and ``request``, ``offers``
    those and ``offer``.  Ids are unique and decide between equal times, the
    least first.  Rows without a key or a time match nothing.
    """
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = requests.where(known).select(key, at, "request", F.lit(1).alias("_kind"))
    given = offers.where(known).select(key, at, "offer", F.lit(2).alias("_kind"))
    # How many requests are too old for an offer is counted at the earliest time it may serve.
    oldest = F.timestamp_micros(F.unix_micros(at) - within_seconds * 1_000_000)
    events = asked.unionByName(given, allowMissingColumns=True)
    events = events.unionByName(given.select(key, oldest.alias(at), "offer", F.lit(0).alias("_kind")), allowMissingColumns=True)
    events = events.withColumns({"_asked": (F.col("_kind") == 1).cast("long"), "_given": (F.col("_kind") == 2).cast("long")})
    counted = totals_before(events, key, at, ["_kind", "request", "offer"], ["_asked", "_given"])

    numbered = counted.where("_kind = 1").select(key, "request", F.col("_asked_before").alias("_served"))
    comes = F.col("_kind") == 2
    queue = counted.where("_kind <> 1").groupBy(key, "offer").agg(
        F.max(F.when(comes, F.col("_given_before"))).alias("place"),
        F.max(F.when(comes, F.col("_asked_before"))).alias("opened"),
        F.max(F.when(~comes, F.col("_asked_before"))).alias("expired"),
    )
    # The queue's position is kept relative to the offer's place, which makes each step a pair of limits.
    step = F.struct("place", (F.col("expired") - F.col("place")).alias("low"), (F.col("opened") - F.col("place") - 1).alias("high"), "offer")
    parts = queue.groupBy(key, F.floor(F.col("place") / part).alias("part")).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    whole = F.aggregate(
        "steps",
        F.struct(F.lit(-_NO_LIMIT).alias("low"), F.lit(_NO_LIMIT).alias("high")),
        lambda all_, one: F.struct(*[_kept_within(all_[end], one["low"], one["high"]).alias(end) for end in ("low", "high")]),
    )
    limits = parts.select(key, F.struct("part", whole["low"].alias("low"), whole["high"].alias("high")).alias("limits"))
    limits = limits.groupBy(key).agg(F.sort_array(F.collect_list("limits")).alias("parts"))
    starts = limits.select(key, _played(limits, F.lit(0).cast("long"), "parts").alias("_start"))
    starts = starts.select(key, F.col("_start.at.part").alias("part"), F.col("_start.value").alias("start"))

    begun = parts.join(starts, [key, "part"])
    played = begun.select(key, _played(begun, F.col("start"), "steps").alias("_step")).select(key, "_step.at.*", "_step.value")
    served = F.greatest(F.col("value"), F.col("low")) + F.col("place")
    taken = played.where(F.greatest("value", "low") <= F.col("high")).select(key, "offer", served.alias("_served"))
    return taken.join(numbered, [key, "_served"]).select("request", "offer")
