"""Turning raw documents into packed training sequences, one stored stage at a time.

Each stage takes (spark, docs, data folder) and returns the next stage's
documents with the same columns.  The last stage returns where the tokens of
every document lie in the packed sequences.  ``run`` writes each stage's
result to the session's shared folder and reads it back, so that a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.corpus import read_corpus, small_batches, stored
from refwatch.llm.disclosure import redact
from refwatch.llm.lines import drop_common_lines
from refwatch.llm.near_duplicates import keep_one_per_class
from refwatch.llm.packing import pack_documents
from refwatch.llm.quality import keep_good


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _with_length(drop_common_lines(docs).select(*docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return keep_one_per_class(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data and terms that reveal it replaced by their kind."""
    return _with_length(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_common_lines),
    ("near duplicates", remove_near_duplicates),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    small_batches(spark)
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
