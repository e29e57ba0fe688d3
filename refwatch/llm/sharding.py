"""Placing documents on shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  Shards take turns, and each claims the first slot of its order that is
still free, so shares differ by one slot at most.  When a shard is added or
removed, most slots keep their owner, and so most documents stay in place.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.corpus import read_corpus

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))
SLOTS = 65_537  # a prime, about a thousand slots per shard


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number that owns each slot; ``slots`` must be a prime above the number of shards."""
    if not shards:
        raise ValueError("at least one shard is needed")
    starts = [xxhash.xxh64_intdigest(name, seed=1) % slots for name in shards]
    steps = [xxhash.xxh64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    owner, claimed = [-1] * slots, 0
    while True:
        for shard, step in enumerate(steps):
            while owner[starts[shard]] >= 0:
                starts[shard] = (starts[shard] + step) % slots
            owner[starts[shard]] = shard
            claimed += 1
            if claimed == slots:
                return owner


def place_on_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, from the hash of ``key``.

    The table has ``slots`` rows whatever the size of ``docs`` and is sent to
    every executor, so placing needs no shuffle.  Equal keys share a shard; so
    do null keys.  Columns of the same names are replaced.
    """
    spark = docs.sparkSession
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "_owner"))
    table = table.select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard"))
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *[c for c in docs.columns if c not in ("slot", "shard")], "slot", "shard"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with its source and length to weigh the shards."""
    return place_on_shards(read_corpus(spark, data_dir).select("doc_id", "source", "n_chars"))
