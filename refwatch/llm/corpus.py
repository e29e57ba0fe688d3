"""Reading corpus tables and writing intermediate tables that survive lost executors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.session import new_run_dir

# Rows handed to Python at once.  Texts can be long, so batches are small.
_ROWS_PER_BATCH = "500"
# Bits of the filter that spares texts a shuffle: 16 MB, whatever the size of the corpus.
_FILTER_BITS = 1 << 27


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """One Parquet table of the corpus folder, with Arrow batches sized for long texts."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers: a batch holds a few hundred texts, not ten thousand."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", _ROWS_PER_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage, so its rows are computed once however
    often they are used, and a lost executor costs no more than the tasks it
    was running.  Readers fetch only the columns they need.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _maybe_among(ids: DataFrame) -> Column:
    """Whether a row's ``doc_id`` may be one of ``ids``; false only if it is not.

    Each id sets one bit of a table of fixed size.  The more ids there are, the
    more other rows pass as well, so an exact join has to follow.
    """

    def bit() -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS)) + 1

    parts = ids.groupBy(F.bitmap_bucket_number(bit()).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit())).alias("bits"))
    table = np.zeros(_FILTER_BITS >> 3, np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)

    @F.pandas_udf("boolean")
    def is_set(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy() - 1
        return pd.Series((table[at >> 3] >> (at & 7) & 1).astype(bool))

    return is_set(bit())


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``; texts of most other rows are not shuffled."""
    return docs.where(_maybe_among(ids)).join(ids, "doc_id", "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids`` or null; texts of most of them are not shuffled."""
    maybe = _maybe_among(ids)
    return docs.where(~maybe).unionByName(docs.where(maybe).join(ids, "doc_id", "left_anti").select(*docs.columns))
