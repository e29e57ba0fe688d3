"""Packing documents into fixed-length training sequences with best-two-fit.

Documents become pieces of at most ``max_tokens`` tokens.  How full the
sequences get depends only on how many pieces there are of each length, a
table of at most ``max_tokens`` rows however large the corpus is.  The driver
plans sequence patterns on that table, and Spark gives every piece its place
by its number among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.llm.bpe import LibraryEncoder, encode_documents
from refwatch.llm.corpus import read_corpus, stored

MAX_TOKENS = 4096
END_OF_DOCUMENT = 1
# Pieces are numbered inside groups of about this many, so no task holds all pieces of a common length.
_GROUP_ROWS = 50_000

_PLACES = "length long, first long, repeats long, copies int, sequence long, offset int"


def fill_sequence(available: list[int], left: dict[int, int], capacity: int) -> list[int]:
    """Lengths of one sequence, longest first, by best-two-fit.

    ``available`` holds the lengths that still have pieces, ascending, and
    ``left`` their numbers.  The sequence is filled greedily with the longest
    piece that fits.  Then its smallest piece gives way to the two unpacked
    pieces that fill the gap it leaves most tightly, if they fill more of it.
    """
    taken: dict[int, int] = {}

    def longest(room: int, spare: int = 0) -> int:
        at = bisect_right(available, room)
        while at and left[available[at - 1]] - taken.get(available[at - 1], 0) - (available[at - 1] == spare) < 1:
            at -= 1
        return available[at - 1] if at else 0

    chosen, room = [], capacity
    while room and (length := longest(room)):
        chosen.append(length)
        taken[length] = taken.get(length, 0) + 1
        room -= length
    if room and len(chosen) > 1:
        smallest = chosen[-1]
        gap, best = room + smallest, (smallest, [smallest])
        for first in available[bisect_right(available, (gap - 1) // 2) : bisect_right(available, gap - 1)]:
            if left[first] > taken.get(first, 0) and (second := longest(gap - first, spare=first)):
                best = max(best, (first + second, [first, second]))
                if best[0] == gap:
                    break
        chosen[-1:] = best[1]
    return sorted(chosen, reverse=True)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces of every length: (length, first, repeats, copies, sequence, offset).

    A pattern is used for as many sequences (``repeats``) as its pieces last,
    so the number of patterns depends on the lengths, not on the documents.
    Pieces numbered from ``first`` among those of their length take its
    ``copies`` places in turn, starting in sequence ``sequence`` at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    available, places, sequence = sorted(left), [], 0
    while available:
        chosen = fill_sequence(available, left, capacity)
        need = {length: chosen.count(length) for length in dict.fromkeys(chosen)}
        repeats, offset = min(left[length] // n for length, n in need.items()), 0
        for length, n in need.items():
            places.append((length, used[length], repeats, n, sequence, offset))
            used[length] += n * repeats
            left[length] -= n * repeats
            offset += n * length
        sequence += repeats
        available = [length for length in available if left[length]]
    return places


def cut_pieces(encoded: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids``: documents closed by the end id, cut only where longer than a sequence."""
    closed = encoded.select(
        "doc_id", F.concat("ids", F.lit(END_OF_DOCUMENT.to_bytes(4, "little"))).alias("ids")
    ).withColumn("total", F.octet_length("ids").cast("long") / 4)
    starts = F.sequence(F.lit(0).cast("long"), F.col("total").cast("long") - 1, F.lit(max_tokens).cast("long"))
    pieces = closed.select("*", F.posexplode(starts).alias("piece", "start"))
    length = F.least(F.lit(max_tokens).cast("long"), F.col("total").cast("long") - F.col("start"))
    cut = F.col("ids").substr((F.col("start") * 4 + 1).cast("int"), (length * 4).cast("int"))
    return pieces.select("doc_id", "piece", "start", length.alias("length"), cut.alias("ids"))


def place_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (any columns, among them ``doc_id, piece, length``).

    Pieces are numbered per length in hashed groups: counts per group come
    first, their running totals give each group its first number, and a
    window numbers the rows of one group.  Equal rows get different places.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(plan_sequences(counts, max_tokens), _PLACES)
    groups = max(counts.values(), default=0) // _GROUP_ROWS + 1
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (
        grouped.withColumn("_row", F.row_number().over(inside) - 1)
        .join(firsts, ["length", "_group"])
        .withColumn("_number", F.col("_before") + F.col("_row"))
    )
    # At most a few places per length: the table is bounded by max_tokens, not by the corpus.
    by_length = places.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first", "repeats", "copies", "sequence", "offset"))).alias("_places")
    )
    place = F.filter("_places", lambda p: p["first"] <= F.col("_number"))
    nth = F.col("_number") - F.col("_place.first")
    return (
        numbered.join(F.broadcast(by_length), "length")
        .withColumn("_place", F.element_at(place, -1))
        .withColumn("sequence_id", F.col("_place.sequence") + nth % F.col("_place.repeats"))
        .withColumn("offset", F.col("_place.offset") + F.floor(nth / F.col("_place.repeats")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, max_tokens: int = MAX_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset`` for all of ``docs``.

    Null and empty texts are documents of one token, the end id.  Repeated
    rows are packed as often as they occur.  An empty table gives no rows.
    Other columns are ignored, whatever their names.
    """
    pieces = cut_pieces(encode_documents(docs, vocabulary, LibraryEncoder), max_tokens)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")), "pieces")
    return place_pieces(pieces, max_tokens)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir)).drop("ids")
