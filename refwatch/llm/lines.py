"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Each batch of documents adds one run: its distinct line hashes, sorted, with
the number of documents that hold each.  When a level has collected
``fanout`` runs they are merged into one run of the next level, so a line is
rewritten a logarithmic number of times.  Documents are then anti-joined with
the lines that enough documents hold.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.corpus import read_corpus, stored

MIN_DOCUMENTS = 10
MIN_CHARACTERS = 1
BATCHES = 4
_BLANKS = " \t\n\v\f\r"
_HASHES = ["h1", "h2"]


def line_hashes(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``doc_id, position, h1, h2`` for every line of every text; a null text is one empty line.

    Lines are compared without outer white space and with A-Z in lower case,
    by 128 hash bits.  Lines shorter than ``min_characters`` get a null
    ``h2``, which never matches, and an ``h1`` of their own, which spreads them.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("position", "line"))
    key = F.translate(F.btrim("line", F.lit(_BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
    lines = lines.select("doc_id", "position", key.alias("key"))
    counts = F.length("key") >= min_characters
    return lines.select(
        "doc_id",
        "position",
        F.when(counts, F.xxhash64("key")).otherwise(F.xxhash64("doc_id", "position")).alias("h1"),
        F.when(counts, F.xxhash64(F.lit(1), "key")).alias("h2"),
    )


class LineRuns:
    """Levels of sorted runs: line hashes with the number of documents that hold the line."""

    def __init__(self, fanout: int = BATCHES):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, hashes: DataFrame, level: int = 0) -> None:
        """Add the lines of one batch (no document may be in two batches), then compact full levels."""
        held = hashes.where("h2 is not null").select("doc_id", *_HASHES).distinct()
        self._add_run(held.groupBy(_HASHES).agg(F.count("*").alias("documents")), level)

    def _add_run(self, counts: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(counts.sortWithinPartitions(_HASHES), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged = self._total(self.levels[level])
            self.levels[level] = []
            self._add_run(merged, level + 1)

    @staticmethod
    def _total(runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy(_HASHES).agg(F.sum("documents").alias("documents"))

    def without(self, hashes: DataFrame, min_documents: int) -> DataFrame:
        """The rows of ``hashes`` whose line fewer than ``min_documents`` documents hold.

        With 1 these are the lines that no earlier batch holds.  The join
        merges sorted runs; adaptive execution splits a very common line.
        """
        runs = self.runs()
        if not runs:
            return hashes
        counts = runs[0] if len(runs) == 1 else self._total(runs)
        return hashes.join(counts.where(F.col("documents") >= min_documents).hint("merge"), _HASHES, "left_anti")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_characters: int = MIN_CHARACTERS,
    batches: int = BATCHES,
) -> DataFrame:
    """``docs`` with the lines that ``min_documents`` documents hold removed from every text.

    Adds ``n_lines`` (before) and ``n_dropped``.  All other columns stay.  The
    order of the remaining lines stays too; a text that loses all lines becomes
    empty, and so does a null text.  Repeated rows count as one document and are
    all kept; rows of one ``doc_id`` must hold one text.  An empty table stays
    empty.
    """
    hashes = stored(line_hashes(docs, min_characters), "lines")
    runs = LineRuns(batches)
    for batch in range(batches):
        runs.add(hashes.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    kept = (
        runs.without(hashes, min_documents)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.sort_array(F.collect_set("position")).alias("_kept"))
    )
    columns = [c for c in docs.columns if c != "text"]
    lines = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        *columns, F.split(F.coalesce("text", F.lit("")), "\n").alias("_lines"), F.coalesce("_kept", F.array()).alias("_kept")
    )
    text = F.array_join(F.transform("_kept", lambda i: F.get("_lines", i)), "\n")
    n_lines = F.size("_lines").cast("long")
    out = lines.select(*columns, text.alias("text"), n_lines.alias("n_lines"), (n_lines - F.size("_kept")).alias("n_dropped"))
    return out.select(*docs.columns, "n_lines", "n_dropped")


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its lines many documents share, and a digest of what is left."""
    cleaned = drop_common_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
