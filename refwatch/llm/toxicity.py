"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

A word list with weights is learnt from labelled documents.  Its densities,
the nearness of second-person words, capitals, punctuation and disguised
spellings make up a document's features.  Labels are only read from the
training rows; language, source and ids are never features.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.corpus import read_corpus, stored

MAX_TRAINING_ROWS = 20_000  # labelled rows that the model is fitted on, taken by hash of their id
MAX_LEXICON = 500
# A listed word occurs in at least so many toxic training documents, and in so large a share of them.
MIN_TOXIC_DOCUMENTS, MIN_TOXIC_SHARE = 3, 0.01
MIN_LOG_ODDS = 1.5
FOLDS = 5
_HELD_OUT, _CALIBRATION = 0, 1

_WORDS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*!|]+[^\W\d_]")
_PLAIN_SPELLING = str.maketrans("013457@$!|", "oieastasil")
_SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch tu te toi ton ta tes vous votre vos "
    "ti tú tus usted ustedes vosotros".split()
)
_NEAR = 5


def fold(doc_id: Column) -> Column:
    """The fold of a document, 0 to ``FOLDS`` - 1; fold 0 is held out from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS


def toxic_words(labelled: DataFrame) -> dict[str, float]:
    """Words that toxic documents hold far more often than others, with their log odds; at most ``MAX_LEXICON``."""
    totals = labelled.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = labelled.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")
    )
    odds = F.log((F.col("bad") + 0.5) / (totals["bad"] + 1)) - F.log((F.col("good") + 0.5) / (totals["good"] + 1))
    chosen = (
        counts.withColumn("odds", odds)
        .where((F.col("bad") >= max(MIN_TOXIC_DOCUMENTS, MIN_TOXIC_SHARE * totals["bad"])) & (F.col("odds") >= MIN_LOG_ODDS))
        .orderBy(F.desc(F.col("odds") * F.log1p("bad")), "word")
        .limit(MAX_LEXICON)
    )
    return {row["word"]: row["odds"] for row in chosen.collect()}


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one whole text."""
    disguised = len(_DISGUISED.findall(text))
    lowered = text.lower()
    words = _WORDS.findall(lowered)
    hits = [i for i, word in enumerate(words) if word in lexicon]
    weights = [lexicon[words[i]] for i in hits]
    if disguised:
        plain = [word for word in map(_plain_spelling, lowered.split()) if word in lexicon]
        weights += [lexicon[word] for word in plain]
    addressed = sum(not _SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in hits)
    n_words, n_chars = max(len(words), 1), max(len(text), 1)
    capitals = sum(map(str.isupper, text.split()))
    return [
        sum(weights) / n_words,
        len(weights) / n_words,
        max(weights, default=0.0),
        math.log1p(len(weights)),
        math.log1p(len({words[i] for i in hits})),
        addressed / n_words,
        capitals / n_words,
        (text.count("!") + text.count("?")) / n_chars,
        (text.count(".") + text.count(",")) / n_chars,
        disguised / n_words,
        math.log(n_words),
    ]


def _plain_spelling(word: str) -> str:
    """A disguised word with its digits and signs read as letters; empty for ordinary words."""
    return word.strip(".,;:!?\"'()").translate(_PLAIN_SPELLING).replace("*", "") if _DISGUISED.search(word) else ""


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """Vector column of ``text_features``."""

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(text_features(text, lexicon)) for text in texts], dtype=object)

    return array_to_vector(compute(F.coalesce(text, F.lit(""))))


class ToxicityModel:
    """A word list, boosted trees over the features, and the calibration of their probabilities."""

    def __init__(self, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
        labels = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
        usable = labels.where((fold(F.col("_id")) != _HELD_OUT) & F.col("toxic").isin(0, 1))
        # A bounded table: at most max_rows ids.
        sample = usable.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        rows = stored(texts.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).drop("_id"), "labelled")
        calibrates = fold(F.col("doc_id")) == _CALIBRATION
        self.lexicon = toxic_words(rows.where(~calibrates))
        rows = rows.select("toxic", calibrates.alias("calibrates"), features(F.col("text"), self.lexicon).alias("features"))
        rows = stored(rows, "features").coalesce(4).cache()
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        self.constant = share
        self.trees = self.calibration = None
        if 0 < (rows.where("not calibrates").agg(F.avg("toxic")).first()[0] or 0.0) < 1:
            trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=7)
            self.trees = trees.fit(rows.where("not calibrates"))
            judged = self._raw(rows.where("calibrates"))
            if judged.count():
                self.calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(judged)
        rows.unpersist()

    def _raw(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
        return scored.drop("rawPrediction", "probability", "prediction", "features")

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` for every row; null texts are scored as empty ones."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(float(self.constant)).alias("score"))
        scored = self._raw(docs.select("doc_id", features(F.col("text"), self.lexicon).alias("features")))
        if self.calibration is None:
            return scored.select("doc_id", F.col("raw").alias("score"))
        # Calibration is a step function; a little of the raw probability keeps the order within a step.
        calibrated = self.calibration.transform(scored)
        return calibrated.select("doc_id", (0.98 * F.col("calibrated") + 0.02 * F.col("raw")).alias("score"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    The model is fitted on labelled documents outside fold 0, which
    ``held_out`` marks.  With labels of one kind only, every document gets
    their average, and without labels 0.
    """
    scored = ToxicityModel(docs, labels).score(docs)
    held_out = fold(F.col("doc_id")) == _HELD_OUT
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones."""
    return score_toxicity(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
