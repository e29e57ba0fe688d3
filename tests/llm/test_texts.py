"""Quality counts, shared lines, personal data, near copies and fingerprints against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from refwatch.llm.corpus import with_ids, without_ids
from refwatch.llm.disclosure import personal_data, protected_spans, redact
from refwatch.llm.lines import LineRuns, drop_common_lines, line_hashes
from refwatch.llm.quality import keep_good, score_quality
from refwatch.llm.winnowing import fingerprint_documents, winnow, with_next
from tests.llm.rows import ODD_TEXTS, documents, words

PROSE = "The river was low that year, and the boats of the town lay on the mud for most of the summer. "


def test_quality_counts_and_verdicts(spark):
    varied = " ".join(PROSE + " ".join(words(12, i)) + "." for i in range(8))
    texts = [*ODD_TEXTS, varied, "*** ".join(words(200, 3)), " ".join(words(30, 5) * 2)]
    rows = {r["doc_id"]: r for r in score_quality(documents(spark, texts).withColumn("kept", F.lit("clash"))).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[j : j + 8]) for j in range(len(found) - 7)]
        times = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if times[w] > 1 for k in range(j, j + 8)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(found), len(repeated)), i
        assert rows[i]["word_chars"] == sum(map(len, found))
    n = len(ODD_TEXTS)
    assert [rows[i]["kept"] for i in (0, 1, n + 1, n + 2)] == [False] * 4
    assert rows[n + 1]["base_failed"] is False
    good = [PROSE + " ".join(words(40, i)) for i in range(3)]
    assert keep_good(documents(spark, good)).count() == 3


def test_text_without_common_words_is_not_kept(spark):
    prose = PROSE + " ".join(words(40, 1))
    texts = [" ".join(words(80, 7)), prose, prose.replace("the ", "The, ")]
    rows = {r["doc_id"]: r for r in score_quality(documents(spark, texts)).collect()}
    assert [(rows[i]["base_failed"], rows[i]["kept"]) for i in range(3)] == [(False, False), (False, True), (False, True)]
    assert rows[1]["word_distance"] == rows[2]["word_distance"]


def test_lines_in_many_documents_go(spark):
    texts = [f"own {i}\n  Shared LINE\t\n\nlast" for i in range(4)] + [None, "shared line", "last"]
    cleaned = {r["doc_id"]: r for r in drop_common_lines(documents(spark, texts), min_documents=5, batches=2).collect()}
    assert cleaned[0]["text"] == "own 0\n\n"[:-1]
    assert [(cleaned[i]["n_lines"], cleaned[i]["n_dropped"]) for i in (0, 4, 5)] == [(4, 2), (1, 0), (1, 1)]
    assert cleaned[4]["text"] == cleaned[5]["text"] == ""


def test_new_batch_against_earlier_runs(spark):
    runs = LineRuns(fanout=2)
    for i in range(3):
        runs.add(line_hashes(documents(spark, [f"line {i}\ncommon"]).withColumn("doc_id", F.lit(i))))
    assert [len(level) for level in runs.levels] == [1, 1]
    left = runs.without(line_hashes(documents(spark, ["line 1\nnew\ncommon"])), min_documents=1)
    assert [r["position"] for r in left.collect()] == [1]


def test_personal_data_and_revealing_terms(spark):
    # Invented people and numbers; 4111 1111 1111 1111 is a well-known test card number.
    # The name stands far from the address, which is a different one in each text.
    texts = [f"Zoltanka {' '.join(words(30, i))} ask at z{i}@mail.example about it {i}" for i in range(5)] + ["ask about z@other.example"]
    texts += [" ".join(words(40, 100 + i)) + " about" * (i % 2) for i in range(40)]
    texts += ["é card 4111 1111 1111 1111, ip 10.0.0.256 10.0.0.25, +49 (30) 123 4567", None]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["spans"]] for r in protected_spans(docs).collect()}
    assert rows[0] == [(4, "Zoltanka"), (0, "z0@mail.example")] and rows[5] == [(0, "z@other.example")]
    assert rows[46] == [(2, "4111 1111 1111 1111"), (1, "10.0.0.25"), (3, "+49 (30) 123 4567")]
    assert not any(rows[i] for i in range(6, 46)) and rows[47] == []
    clean = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert clean[46] == "é card [CARD], ip 10.0.0.256 [IP], [PHONE]"
    assert clean[10] == texts[10] and clean[47] is None


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses; the card number is a well-known test number.
    texts = ["10.0.0.1 then a@mail.example, b@mail.example", "4111 1111 1111 1111 or 10.0.0.2 or +49 30 1234567", "none", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in personal_data(spark, str(tmp_path)).collect()}
    counts = [tuple(rows[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")) for i in range(4)]
    assert counts == [(2, 1, 0, 0), (0, 1, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert rows[0]["base_sha256"] == hashlib.sha256(b"ip:0:8,email:14:28,email:30:44").hexdigest()


def test_personal_data_of_rows_without_an_id(spark):
    # The addresses are made up.
    docs = documents(spark, ["ask a@mail.example", "ask b@mail.example", None]).withColumn("doc_id", F.when(F.col("doc_id") == 0, 0))
    assert {r["text"] for r in redact(docs).collect()} == {"ask [EMAIL]", None}


def test_rows_are_parted_by_id(spark):
    docs = spark.createDataFrame([(i % 900 if i else None, str(i)) for i in range(1000)], "doc_id long, text string")
    ids = docs.where("doc_id % 7 = 0").select("doc_id").distinct()
    assert sorted(r["text"] for r in with_ids(docs, ids).collect()) == sorted(str(i) for i in range(1, 1000) if i % 900 % 7 == 0)
    assert sorted(r["text"] for r in without_ids(docs, ids).collect()) == sorted(str(i) for i in range(1000) if not i or i % 900 % 7)
    assert with_ids(docs, ids.limit(0)).isEmpty()
    assert without_ids(docs, ids.limit(0)).count() == 1000


def test_fingerprints_keep_the_match_guarantee(spark):
    shared = " ".join(words(60, 2))
    one, two = (winnow(" ".join(words(80, s)) + shared + " ".join(words(50, s + 1))) for s in (11, 21))
    assert set(one[0].tolist()) & set(two[0].tolist())
    rows = fingerprint_documents(documents(spark, ODD_TEXTS)).orderBy("doc_id").collect()
    assert rows[6]["hashes"] == rows[7]["hashes"] and rows[0]["hashes"] == []


def test_short_texts_share_hashes_after_an_edit():
    for seed in range(50):
        text, other = (" ".join(words(20, s))[:100] for s in (seed, 1000 + seed))
        edited = text[:50] + other[:50]
        assert set(winnow(text)[0].tolist()) & set(winnow(edited)[0].tolist())


def test_next_document_goes_down_and_around(spark):
    docs = documents(spark, [hashlib.md5(str(i).encode()).hexdigest() for i in range(50)])
    following = {r["doc_id"]: r["next_source"] for r in with_next(docs.withColumn("source", F.col("doc_id")), ["source"]).collect()}
    assert following == {i: (i - 1) % 50 for i in range(50)}
