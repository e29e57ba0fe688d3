"""Order-dependent aggregates that stay parallel when one key is very large.

A plain window partitioned by a hot key (or by nothing) sorts that whole key
in one task.  These operators cut time or id ranges into fixed-width
buckets, aggregate per bucket, turn bucket totals into prefixes over the
small bucket table, and finish inside each bucket, so no task holds more
than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def trailing_count(
    df: DataFrame, row_key: str, key: str, ts: str, width_seconds: int, bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``window_count``: rows of the same ``key`` with ``ts`` in [ts - width, ts].

    Counts are differences of two rank queries on the key's timeline,
    #{x <= t} - #{x < t - width}; each rank is the total of earlier buckets
    (a running sum over the key's bucket table, a few thousand rows per
    year) plus a count inside the point's own bucket.  ``row_key`` must be
    unique; rows need non-null ``key`` and ``ts``.
    """
    width = width_seconds * _MICROS_PER_SECOND
    bucket_width = bucket_seconds * _MICROS_PER_SECOND
    rows = df.withColumn("_row", F.col(row_key)).withColumn("_t", F.unix_micros(F.col(ts)))
    data = rows.select(key, "_row", F.col("_t").alias("_at"), F.lit(1).alias("_w"), F.lit(False).alias("_query"))
    queries = rows.select(key, "_row", (F.col("_t") - width).alias("_at"), F.lit(0).alias("_w"), F.lit(True).alias("_query"))
    points = data.unionByName(queries).withColumn("_bucket", F.floor(F.col("_at") / bucket_width))

    buckets = points.groupBy(key, "_bucket").agg(F.sum("_w").alias("_n"))
    before = buckets.select(
        key,
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_at")
    upto = F.sum("_w").over(in_bucket.rangeBetween(Window.unboundedPreceding, 0))
    below = F.coalesce(F.sum("_w").over(in_bucket.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = points.withColumn("_within", F.when(F.col("_query"), below).otherwise(upto))
    ranked = ranked.join(before, [key, "_bucket"]).select(
        "_row", "_query", (F.col("_before") + F.col("_within")).alias("_rank")
    )
    per_row = ranked.groupBy("_row").agg(
        (F.sum(F.when(~F.col("_query"), F.col("_rank"))) - F.sum(F.when(F.col("_query"), F.col("_rank")))).alias(
            "window_count"
        )
    )
    return rows.join(per_row, "_row").drop("_row", "_t")


def running_max_before(df: DataFrame, order: str, value: str, out: str, bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` among rows with a smaller ``order``.

    ``order`` must be a unique integer.  Rows are cut into fixed-width
    ``order`` ranges; each range's maximum becomes a prefix maximum over
    the range table, and the in-range part is a running window over at most
    ``bucket_width`` rows.
    """
    tagged = df.withColumn("_bucket", F.floor(F.col(order) / bucket_width))
    per_bucket = tagged.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    prefix = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prefix"),
    )
    inside = F.max(value).over(
        Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        tagged.withColumn("_inside", inside)
        .join(prefix, "_bucket")
        .withColumn(out, F.greatest("_prefix", "_inside"))
        .drop("_bucket", "_inside", "_prefix")
    )


def previous_non_null(
    df: DataFrame, key: str, order: str, cols: list[str], prefix: str = "prev_", bucket_width: int = 1 << 20
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the latest non-null value among earlier rows of the same key.

    ``order`` must be a unique integer.  Each key's rows are cut into
    fixed-width ``order`` ranges.  The latest non-null value of every range
    (a grouped ``max_by`` that combines partially) is carried forward over
    the key's small range table, and the part inside a range is a running
    window over at most ``bucket_width`` rows, so a key holding a large
    share of all rows is still spread over many tasks.
    """
    tagged = df.withColumn("_bucket", F.floor(F.col(order) / bucket_width))
    per_bucket = tagged.groupBy(key, "_bucket").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last{i}") for i, c in enumerate(cols)]
    )
    earlier_buckets = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        key, "_bucket", *[F.last(f"_last{i}", ignorenulls=True).over(earlier_buckets).alias(f"_before{i}") for i in range(len(cols))]
    )
    earlier_rows = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = tagged.select(
        "*", *[F.last(F.col(c), ignorenulls=True).over(earlier_rows).alias(f"_inside{i}") for i, c in enumerate(cols)]
    )
    joined = inside.join(carried, [key, "_bucket"])
    return joined.select(
        *df.columns, *[F.coalesce(f"_inside{i}", f"_before{i}").alias(prefix + c) for i, c in enumerate(cols)]
    )
