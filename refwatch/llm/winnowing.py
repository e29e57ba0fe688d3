"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and from every window of
``WINDOW`` consecutive hashes the least one is kept, the rightmost among
equals.  Two texts that share ``GRAM + WINDOW - 1`` characters in a row
therefore always share a hash, and its positions show where.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refwatch.llm.corpus import read_corpus

GRAM = 16  # characters; a power of two, as the hash doubles its length
WINDOW = 16  # hashes; a power of two.  Small, so that a shared sentence and half of a short text keep common hashes
_BLOCK = 1 << 20  # characters hashed at once, so memory stays bounded for any text
_POSITION_BITS = 24
_FINGERPRINT = T.StructType().add("hashes", T.ArrayType(T.LongType())).add("positions", T.ArrayType(T.IntegerType()))


def gram_hashes(characters: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash of each run of ``gram`` characters, from two runs of half the length at a time."""
    hashes, width, base = characters.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < gram:
        hashes = hashes[:-width] * np.uint64(base) + hashes[width:]
        base, width = base * base % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) kept for ``text``, by position; a text shorter than a gram is one gram, an empty one none."""
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(characters):
        return np.empty(0, np.int64), np.empty(0, np.int32)
    if len(characters) < gram:
        characters = np.pad(characters, (0, gram - len(characters)))
    kept, overlap = [], gram + window - 2
    for start in range(0, max(len(characters) - overlap, 1), _BLOCK):
        hashes = gram_hashes(characters[start : start + _BLOCK + overlap], gram)
        # High bits: the hash.  Low bits: the position counted down, so that the rightmost of equals is least.
        last = (1 << _POSITION_BITS) - 1
        places = np.uint64(last) - np.arange(start, start + len(hashes), dtype=np.uint64) % np.uint64(last + 1)
        least = hashes >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS) | places
        if len(least) <= window:
            kept.append((least.min(keepdims=True), start))
            continue
        width = 1
        while width < window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        kept.append((least[np.flatnonzero(np.diff(least, prepend=~least[:1]))], start))
    keys = np.concatenate([k for k, _ in kept])
    offsets = np.concatenate([np.full(len(k), s, np.int64) for k, s in kept])
    wrapped = last - (keys & np.uint64(last)).astype(np.int64)
    positions = offsets + (wrapped - offsets) % (last + 1)
    positions, first = np.unique(positions, return_index=True)
    return (keys[first] >> np.uint64(_POSITION_BITS)).astype(np.int64), positions.astype(np.int32)


@F.pandas_udf(_FINGERPRINT)
def fingerprint(texts: pd.Series) -> pd.DataFrame:
    """Struct of the kept hashes and their positions."""
    kept = [winnow(text or "") for text in texts]
    return pd.DataFrame({"hashes": [h for h, _ in kept], "positions": [p for _, p in kept]}, index=texts.index)


def likeness(left: Column, right: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both hold; 1 for two empty ones."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / union)


def as_text(hashes: Column) -> Column:
    """A fingerprint's distinct hashes in hexadecimal, in order of first position."""
    return F.array_join(F.transform(F.array_distinct(hashes), lambda h: F.hex(h)), " ")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next lower ``doc_id``; the lowest takes the highest.

    Ids are cut into ranges that end at ids found in the data.  The document
    at a range's upper end is also sent to the range above, where it follows
    the lowest one, so every range finds its neighbours alone and texts are
    shuffled once.  A null id counts as the lowest.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    ends = docs.agg(F.percentile_approx("_id", shares, F.lit(10 * ranges)).alias("ends"), F.max("_id").alias("top")).first()
    if ends["top"] is None:
        return docs.select(*docs.columns[:-1], *[F.col(c).alias(f"next_{c}") for c in columns])
    ends = sorted({*ends["ends"], ends["top"]})
    bounds = F.array(*map(F.lit, ends))
    own = F.size(F.filter(bounds, lambda end: end < F.col("_id")))
    above = F.when(F.array_contains(bounds, F.col("_id")), (F.col("_range") + 1) % len(ends))
    rows = docs.withColumn("_range", own)
    rows = rows.withColumn("_ranges", F.array_compact(F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")),
                                                              F.when(above.isNotNull(), F.struct(above.alias("at"), F.lit(True).alias("guest"))))))
    rows = rows.select("*", F.explode("_ranges").alias("_place"))
    order = Window.partitionBy("_place.at").orderBy("_place.guest", F.desc("_id"))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return rows.select("*", *following).where("not _place.guest").drop("_id", "_range", "_ranges", "_place")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``hashes`` and ``positions`` (see the module's text).

    Equal texts get equal fingerprints, null and empty texts an empty one.
    Repeated rows stay; columns of the same names are replaced.
    """
    kept = docs.withColumn("_kept", fingerprint(F.coalesce("text", F.lit(""))))
    return kept.withColumns({"hashes": F.col("_kept.hashes"), "positions": F.col("_kept.positions")}).drop("_kept")


@F.pandas_udf(T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("own", "next", "edited")]))
def _compared(texts: pd.Series, following: pd.Series, edited: pd.Series) -> pd.DataFrame:
    """The hashes of each text, the next one and an edited one.  The next text is mostly that of the next row, so it is remembered."""
    hashes = lru_cache(maxsize=2)(lambda text: winnow(text)[0])
    rows = [(hashes(own), winnow(changed)[0], hashes(after)) for own, after, changed in zip(texts, following, edited, strict=True)]
    own, changed, after = zip(*rows, strict=True) if rows else ((), (), ())
    return pd.DataFrame({"own": own, "next": after, "edited": changed}, index=texts.index)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far fingerprints follow an edit: each document against itself with its second half exchanged.

    The second half is replaced by the beginning of the next document.  The
    likeness to the edited text should be well above that to the next document.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, ["text"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars - half), F.left("next_text", half))
    compared = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    return compared.select("*", _compared("text", "next_text", "edited").alias("hashes")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("hashes.own")).alias("fingerprint"),
        as_text(F.col("hashes.edited")).alias("edited_fingerprint"),
        likeness(F.col("hashes.own"), F.col("hashes.edited")).alias("near_edited"),
        likeness(F.col("hashes.own"), F.col("hashes.next")).alias("near_next"),
    )
