"""Near copies by SimHash fingerprints that differ in a few bits.

Each text becomes a 64-bit fingerprint: a bit is set if it is set in over half
the hashes of the text's four-word shingles.  Fingerprints that differ in at
most ``DISTANCE`` bits are linked, and linked ones form a component.

No two fingerprints are compared unless they can be linked.  Cut into
segments of which there are more than half as many as bits may differ, linked
fingerprints agree in one segment but for at most one bit.  So every
fingerprint is indexed by its segments with one bit left out, each bit in
turn, and an equality join on these variants finds all links.

Thousands of near copies of one text share nearly all their variants.  Such
crowded segments are not compared pair by pair: two fingerprints are linked
exactly if some 64-bit value differs from each of them in at most half as many
bits, so each is linked to the least one around every such value instead.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refwatch.llm.corpus import read_corpus, stored
from refwatch.operators.graph import connected_components

BITS = 64
SHINGLE = 4
DISTANCE = 4
# Fingerprints that may share the value of a segment before they count as crowded.
CROWD = 64
_SEED = 42
_BLOCK = 1 << 18  # hashes held at once, so that memory stays bounded for very long texts
_shingle_hash = partial(xxhash.xxh64_intdigest, seed=_SEED)


def simhash(text: bytes) -> int:
    """The fingerprint of a UTF-8 text; 0 for one without words.

    ``bytes.lower`` and ``bytes.split`` know ASCII letters and white space only, as fits texts of any language.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)), strict=False))
    if len(words) < SHINGLE:
        shingles = iter([b" ".join(words)])
    total, counts = 0, np.zeros(BITS, np.int64)
    while len(hashes := np.fromiter(map(_shingle_hash, islice(shingles, _BLOCK)), np.dtype("<u8"))):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


@F.arrow_udf(T.LongType())
def _simhashes(texts: pa.Array) -> pa.Array:
    return pa.array([simhash(text or b"") for text in texts.cast(pa.binary()).to_pylist()], pa.int64())


def segment_masks(fingerprints: int, distance: int = DISTANCE) -> list[int]:
    """Sets of bits, in one of which linked fingerprints differ in at most one bit.

    The fewest segments do for millions of fingerprints.  For more of them
    there are more segments, taken together by two, three and so on, so that a
    value has longer keys and few of the given number of fingerprints share it.
    """
    for together in range(1, BITS // 2):
        segments = distance // 2 + 1 if together == 1 else distance + together - 1
        if fingerprints / 2 ** (BITS * together // segments) <= CROWD / 8:
            break
    ends = [BITS * i // segments for i in range(segments + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, together)]


def _longs(values: list[int]) -> Column:
    """A constant array; values from 2 ** 63 on become negative."""
    return F.split(F.lit(",".join(str(v - (v >> 63 << 64)) for v in values)), ",").cast("array<bigint>")


def _differing(left: str, right: str) -> Column:
    return F.col(left).bitwiseXOR(F.col(right))


def _variants(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """``fingerprint, crowded, variant, key, parted``: each segment without one of its bits, each bit in turn.

    Two fingerprints that agree in a whole segment share all its variants, those
    that differ in one bit only one.  The bit ``parted`` tells which: it must
    differ, or is 0 in the first variant, where both kinds count.
    """
    bits = [[1 << i for i in range(BITS) if mask >> i & 1] for mask in masks]
    rows = [(s, mask - bit, bit * (bit != bits[s][0])) for s, mask in enumerate(masks) for bit in bits[s]]
    columns = [_longs(list(column)).alias(name) for name, column in zip(("segment", "kept", "parted"), zip(*rows, strict=True), strict=True)]
    exploded = fingerprints.select("fingerprint", "crowded", F.posexplode(F.arrays_zip(*columns)).alias("variant", "_cut"))
    return exploded.select(
        "fingerprint",
        F.array_contains("crowded", F.col("_cut.segment")).alias("crowded"),
        "variant",
        F.col("fingerprint").bitwiseAND(F.col("_cut.kept")).alias("key"),
        "_cut.parted",
    )


def _with_crowds(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Add ``crowded``: the numbers of the segments whose value more than ``CROWD`` fingerprints share."""
    values = F.transform(_longs(masks), lambda mask: F.col("fingerprint").bitwiseAND(mask))
    held = fingerprints.select("fingerprint", F.posexplode(values).alias("segment", "value"))
    crowds = held.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).drop("n")
    crowded = held.join(crowds, ["segment", "value"]).groupBy("fingerprint")
    crowded = crowded.agg(F.collect_set(F.col("segment").cast("bigint")).alias("crowded"))
    none = F.array().cast("array<bigint>")
    return fingerprints.join(crowded, "fingerprint", "left").select("fingerprint", F.coalesce("crowded", none).alias("crowded"))


def _crowd_links(crowded: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint with the least one around every value near it; no value has more than a few thousand around it."""
    near = [sum(1 << i for i in bits) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    around = crowded.select("fingerprint", F.explode(_longs(near)).alias("_flip"))
    around = around.select("fingerprint", _differing("fingerprint", "_flip").alias("value"))
    least = F.min("fingerprint").over(Window.partitionBy("value"))
    return around.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a <> b").distinct()


def fingerprint_links(fingerprints: DataFrame, distance: int = DISTANCE, masks: list[int] | None = None) -> DataFrame:
    """Pairs ``a, b`` that join every two ``fingerprint`` rows differing in at most ``distance`` bits, an even number.

    The rows must be distinct.  Pairs within a crowded segment are joined
    through others (see the module's text), all other pairs directly.
    """
    masks = masks or segment_masks(fingerprints.count(), distance)
    marked = stored(_with_crowds(fingerprints, masks), "fingerprints")
    variants = _variants(marked, masks)
    sparse = variants.where("not crowded")
    # Merged, because Spark takes the table for as small as the fingerprints it is made of and would send it everywhere.
    other = sparse.select("variant", "key", F.col("fingerprint").alias("other")).hint("merge")
    linked = (F.bit_count(_differing("fingerprint", "other")) <= distance) & (
        _differing("fingerprint", "other").bitwiseAND(F.col("parted")) == F.col("parted")
    )
    keys = [variants["variant"] == other["variant"], variants["key"] == other["key"]]
    pair = [F.col("fingerprint").alias("a"), F.col("other").alias("b")]
    among = sparse.join(other, [*keys, linked, F.col("fingerprint") < F.col("other")]).select(*pair)
    across = variants.where("crowded").join(other, [*keys, linked]).select(*pair)
    return among.unionByName(across).distinct().unionByName(_crowd_links(marked.where(F.size("crowded") > 0), distance))


def _thinned(links: DataFrame) -> DataFrame:
    """Fewer links between the same fingerprints: all that one is linked with are linked to the least of them instead.

    Among many near copies of one text that is nearly always the same one.
    """
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs = pairs.withColumn("least", F.min("low").over(Window.partitionBy("high")))
    ends = pairs.select(F.explode(F.array("high", "low")).alias("a"), F.col("least").alias("b"))
    return ends.where("a <> b").distinct()


def near_copy_components(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``; ``component_id`` is the least id of the component.

    Null, empty and wordless texts have the fingerprint 0, which is linked like
    any other.  Repeated rows stay.  Rows with a null id are linked too, but
    name a component only if all its ids are null.  An empty table gives no rows.
    """
    signed = stored(docs.select("doc_id", _simhashes("text").alias("fingerprint")), "simhashes")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-simhashes")
    links = stored(_thinned(fingerprint_links(distinct.select("fingerprint"), distance)), "simhash-links")
    reached = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    ids = reached.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = distinct.join(reached.join(ids, "component").select("fingerprint", "component_id"), "fingerprint", "left")
    labels = labels.select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return signed.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal and the component of near copies that it belongs to."""
    found = near_copy_components(read_corpus(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
