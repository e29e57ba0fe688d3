"""The documents that match a text best, found through the lengths of impact vectors.

A document is a vector with one impact per term: how much of the term's
weight it earns, which grows with the term's occurrences and falls with the
document's length.  A query is a vector of its terms' weights, and the score is
their inner product.

Only the terms of the queries are kept.  Vectors are searched in buckets, the
longest first.  An inner product is at most the product of both lengths, so a
query skips all buckets that are too short to beat the worst of its best
documents so far.  Inside a bucket, the coordinates of the query's heaviest
terms are multiplied out and the rest is bounded in the same way.  What is left
is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refwatch.llm.corpus import read_corpus, stored

TOP = 10
# Queries searched for in one pass over the documents.
QUERIES_AT_ONCE = 1_000
BUCKETS = 4
# Terms of a query that are multiplied out before the rest is bounded.
HEAVY_TERMS = 8
_ROUNDING = 1 + 1e-9
_LAST_ID = (1 << 63) - 1

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.  In UTF-8 the
# bytes of the latter are 128 and above, so one table of bytes does.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_LONGS = T.ArrayType(T.LongType())
_COUNTED = T.StructType().add("n_terms", T.LongType()).add("terms", _LONGS).add("counts", _LONGS)
_VECTOR = T.StructType().add("length", T.DoubleType()).add("impacts", _LONGS)
_FOUND = T.StructType().add("query", T.IntegerType()).add("doc_id", T.LongType()).add("score", T.LongType())


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in order."""
    text = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` hold, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Queries:
    """Some queries as vectors of term weights over their common vocabulary."""

    def __init__(self, rows: Sequence[Row]):
        counted = [Counter(terms(row["text"])) for row in rows]
        self.ids = [row["item_id"] for row in rows]
        self.vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
        self.terms = [np.array([self.vocabulary[t] for t in c], np.int64) for c in counted]
        self.counts = [np.array([*c.values()], np.int64) for c in counted]

    def weigh(self, weights: np.ndarray) -> None:
        """Set the weight of every term; each query's heaviest terms come first."""
        self.weights = []
        for i, (of, counts) in enumerate(zip(self.terms, self.counts, strict=True)):
            own = weights[of] * counts
            order = np.argsort(-own)
            self.terms[i], self.counts[i] = of[order], counts[order]
            self.weights.append(own[order])
        self.lengths = np.array([np.sqrt((w.astype(float) ** 2).sum()) for w in self.weights])


def _lists(parts: list[np.ndarray], offsets: np.ndarray) -> pa.ListArray:
    flat = np.concatenate([np.empty(0, np.int64), *parts])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: all terms of each text counted, those of the vocabulary by number."""

    @F.arrow_udf(_COUNTED)
    def count(texts: pa.Array) -> pa.Array:
        totals, found, counts = [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = terms(text)
            known = Counter(map(vocabulary.get, words))
            known.pop(None, None)
            totals.append(len(words))
            found.append(np.fromiter(known, np.int64, len(known)))
            counts.append(np.fromiter(known.values(), np.int64, len(known)))
        offsets = np.cumsum([0, *map(len, found)])
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), _lists(found, offsets), _lists(counts, offsets)], _COUNTED.names)

    return docs.select("doc_id", count("text").alias("_found")).select("doc_id", "_found.*")


def _vectors(counted: DataFrame, documents: int, all_terms: int) -> DataFrame:
    """``doc_id, terms, impacts, length`` of the documents that hold a term of the vocabulary."""

    @F.arrow_udf(_VECTOR)
    def weigh(n_terms: pa.Array, counts: pa.Array) -> pa.Array:
        offsets = np.asarray(counts.offsets)
        sizes, times = np.diff(offsets), np.asarray(counts.flatten())
        # How long the document is, in percent of the average, softened: an average one has 100.
        measure = 25 + 75 * np.asarray(n_terms) * documents // all_terms
        impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(measure, sizes))
        starts = offsets[:-1] - offsets[0]
        lengths = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, starts))
        return pa.StructArray.from_arrays([pa.array(lengths), _lists([impacts], offsets - offsets[0])], _VECTOR.names)

    held = counted.where(F.size("terms") > 0)
    return held.select("doc_id", "terms", weigh("n_terms", "counts").alias("_vector")).select("doc_id", "terms", "_vector.*")


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search(queries: Queries, least: np.ndarray, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds the ``top`` documents of each query among its own; ``least`` is the score each must reach."""

    def candidates(query: int, matrix: np.ndarray, squares: np.ndarray, bound: int) -> np.ndarray:
        """The documents that may reach ``bound``, by the heaviest coordinates and the length of the others."""
        of, weights = queries.terms[query], queries.weights[query].astype(float)
        heavy = matrix[of[:HEAVY_TERMS]].astype(float)
        rest = np.maximum(squares - (heavy**2).sum(axis=0), 0)
        most = weights[:HEAVY_TERMS] @ heavy + np.sqrt((weights[HEAVY_TERMS:] ** 2).sum() * rest)
        return np.flatnonzero(most * _ROUNDING >= bound)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        best = [(nothing, nothing)] * len(queries.ids)
        bounds = least.copy()
        for batch in batches:
            ids, lengths = np.asarray(batch["doc_id"]), np.asarray(batch["length"])
            held, impacts = batch["terms"], batch["impacts"]
            matrix = np.zeros((len(queries.vocabulary), len(ids)), np.int64)
            places = np.repeat(np.arange(len(ids)), np.diff(np.asarray(held.offsets)))
            matrix[np.asarray(held.flatten()), places] = np.asarray(impacts.flatten())
            for query in np.flatnonzero(queries.lengths * lengths.max() * _ROUNDING >= bounds):
                near = candidates(query, matrix, lengths**2, bounds[query])
                scores = queries.weights[query] @ matrix[np.ix_(queries.terms[query], near)]
                good = scores >= bounds[query]
                known = best[query]
                best[query] = _best(np.append(known[0], ids[near[good]]), np.append(known[1], scores[good]), top)
                if len(best[query][1]) == top:
                    bounds[query] = max(bounds[query], best[query][1][-1])
        sizes = [len(ids) for ids, _ in best]
        columns = [np.repeat(np.arange(len(best), dtype=np.int32), sizes), *(np.concatenate([nothing, *part]) for part in zip(*best, strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return search


def _rank(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``query, rank, doc_id, score`` for one block of queries, by their place in it."""
    best, order = docs.sparkSession.createDataFrame([], _FOUND), Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    if not queries.vocabulary:
        return best.withColumn("rank", F.row_number().over(order))
    counted = stored(_count_terms(docs, queries.vocabulary), "term-counts")
    documents, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()
    weights = np.full(len(queries.vocabulary), term_weight(documents, 0), np.int64)
    for row in holding:
        weights[row["term"]] = term_weight(documents, row["n"])
    queries.weigh(weights)

    vectors = stored(_vectors(counted, documents, all_terms or 1), "impact-vectors")
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    ends = vectors.agg(F.percentile_approx("length", shares, F.lit(1000)), F.max("length")).first()
    ends = sorted({*(ends[0] or []), ends[1] or 0.0}, reverse=True)
    bounds = np.ones(len(queries.ids), np.int64)
    for longest, shorter in zip(ends, [*ends[1:], -1.0], strict=True):
        if not (queries.lengths * longest * _ROUNDING >= bounds).any():
            break
        bucket = vectors.where((F.col("length") <= longest) & (F.col("length") > shorter))
        found = bucket.sortWithinPartitions(F.desc("length")).mapInArrow(_search(queries, bounds, top), _FOUND)
        ranked = best.unionByName(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ranked = stored(ranked, "best-documents")
        for row in ranked.where(F.col("rank") == top).collect():
            bounds[row["query"]] = row["score"]
        best = ranked.drop("rank")
    return best.withColumn("rank", F.row_number().over(order))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of highest score for the text of each item.

    Only scores above 0 count, so an item may have fewer rows, or none if its
    text is null or has no terms.  Equal scores rank by ``doc_id``, which is a
    whole number; documents without one come last.  Null and empty texts match
    nothing.  Repeated documents are ranked one by one; of the rows of one item
    the least text counts.  Empty tables give no rows.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"), "text")
    items = items.groupBy("item_id").agg(F.min("text").alias("text"))
    key = T.StructType([T.StructField("query", T.IntegerType()), items.schema["item_id"]])
    doc_id = F.nullif("doc_id", F.lit(_LAST_ID)).alias("doc_id")

    def ranked(block: Sequence[Row]) -> DataFrame:
        queries = Queries(block)
        ids = docs.sparkSession.createDataFrame([*enumerate(queries.ids)], key)
        return _rank(docs, queries, top).join(F.broadcast(ids), "query").select("item_id", "rank", doc_id, "score")

    blocks = batched(items.toLocalIterator(), QUERIES_AT_ONCE)
    return reduce(DataFrame.unionByName, map(ranked, blocks), ranked(()))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, to see what of a benchmark is in the corpus."""
    return rank_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
