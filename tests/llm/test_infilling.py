"""Rearranged texts against a plain Python version, and restored ones against the originals."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from refwatch.llm.infilling import fill_in_middle, infilling_texts, restored_text
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents, words

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text: str | None) -> tuple:
    """n_units, form, prefix_chars, middle_chars and output, one text at a time."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts_against_plain_python(spark):
    # Made-up texts; the markers in some of them are there on purpose.
    texts = [t for t in ODD_TEXTS for _ in range(6)] + ["a <P> b", "<S>", "<p> x", " lead and trail \n", "\t", "a b \x85c"] * 6
    texts += [" ".join(words(40, seed)) + " é漢😀 " for seed in range(60)]
    docs = documents(spark, texts).withColumn("form", F.lit("clash"))
    docs = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))).repartition(3)
    rows = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 1
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = None if row["doc_id"] is None else texts[row["doc_id"]]
        found = (row["n_units"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"])
        assert found == expected(row["doc_id"], text), row["doc_id"]
        assert row["restored"] == (text or "")
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_digests_of_a_whole_table(spark):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    rows = infilling_texts(spark, data_dir("odd")).collect()
    assert len(rows) >= len(docs)
    for row in rows:
        n, form, prefix, middle, output = expected(row["doc_id"], docs[row["doc_id"]])
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (n, form, prefix, middle)
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256((docs[row["doc_id"]] or "").encode()).hexdigest()
