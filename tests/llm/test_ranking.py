"""Best documents of each item against scores of all pairs in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from refwatch.llm import ranking
from refwatch.llm.ranking import benchmark_matches, rank_documents
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], items: dict, top: int = 10) -> list[tuple]:
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = []
    for item, text in items.items():
        scored = []
        for doc_id, c in counted:
            measure = 25 + 75 * sum(c.values()) * n_docs // total
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in terms(text) if t in c}
            score = sum(weights[t] * (10**9 * c[t] // (1000 * c[t] + 8 * measure)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        scored.sort()
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:top], 1)]
    return sorted(out)


def test_small_tables_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 13)
    draw, pool = random.Random(3), [*words(60, 1), "Éa", "漢字", "x9"]
    texts = [*ODD_TEXTS, *(" ".join(draw.choices(pool, k=draw.randint(1, 80))) for _ in range(150))]
    texts += texts[20:40]  # ties
    docs = documents(spark, texts).repartition(3)
    # One document without an id, last among its equals.
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") != 25, F.col("doc_id"))).withColumn("score", F.lit("clash"))
    items = {i: " ".join(draw.choices(pool, k=draw.randint(1, 30))).title() for i in range(20)} | {20: None, 21: "- ,", 22: "unheardof", 23: texts[30]}
    table = spark.createDataFrame([*items.items(), (3, items[3])], "item_id long, text string")
    rows = [(None if i == 25 else i, text) for i, text in enumerate(texts)]
    for top in (10, 1000):
        found = rank_documents(docs, table, top)
        assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected(rows, items, top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rank_documents(docs.limit(0), table).collect() == rank_documents(docs, table.limit(0)).collect() == []


def test_benchmark_items_of_a_whole_table(spark):
    tables = {name: spark.read.parquet(f"{data_dir('odd')}/{name}.parquet") for name in ("documents", "benchmark")}
    docs = [tuple(r) for r in tables["documents"].select("doc_id", "text").collect()]
    items = {r["item_id"]: r["text"] for r in tables["benchmark"].collect()}
    assert sorted(map(tuple, benchmark_matches(spark, data_dir("odd")).collect())) == expected(docs, items)
