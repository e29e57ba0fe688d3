"""Fingerprints against plain Python, and their links against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from refwatch.llm import simhash
from refwatch.llm.simhash import document_components, fingerprint_links, near_copy_components, segment_masks
from refwatch.operators.graph import connected_components
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents, words


def slow_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(len(found) - 3, min(len(found), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(fingerprints: list[int], distance: int = 4) -> dict[int, int]:
    """The least number that each one reaches, by comparing all pairs."""
    left, label = set(fingerprints), {}
    while left:
        reached = frontier = {min(left)}
        while frontier:
            frontier = {b for b in left - reached if any((a ^ b).bit_count() <= distance for a in frontier)}
            reached = reached | frontier
        label |= dict.fromkeys(reached, min(reached))
        left -= reached
    return label


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_odd_texts_and_copies(spark):
    long = words(400, 1)
    texts = [*ODD_TEXTS, " ".join(long), " ".join([*long[:-1], "changed"]), " ".join(long).upper(), "É é", " ".join(words(90, 7))]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("clash"))
    rows = {r["doc_id"]: r for r in near_copy_components(docs).collect()}
    numbers = [slow_fingerprint(text) for text in texts]
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [signed(n) for n in numbers]
    label = slow_components(numbers)
    least = {c: min(i for i, n in enumerate(numbers) if label[n] == c) for c in label.values()}
    assert {i: r["component_id"] for i, r in rows.items()} == {i: least[label[n]] for i, n in enumerate(numbers)}
    assert near_copy_components(docs.limit(0)).collect() == []


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = documents(spark, ["one two three four five", "six", "six"])
    docs = docs.unionByName(docs.where("doc_id > 0")).withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    found = sorted((r["component_id"] or 0, r["doc_id"] or 0) for r in near_copy_components(docs).collect())
    assert found == [(0, 0), (2, 0), (2, 0), (2, 2), (2, 2)]


@pytest.mark.parametrize("together", [1, 2, 3])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(simhash, "CROWD", 8)
    draw = random.Random(together)

    def near(value: int, bits: int) -> int:
        return value ^ sum(1 << i for i in draw.sample(range(64), bits))

    # Chains of near numbers, one crowd around a single number, and pairs just within and just beyond the distance.
    numbers = {draw.getrandbits(64) for _ in range(100)}
    for value in list(numbers)[:60]:
        numbers |= {near(value, 4), near(value, 5), near(near(value, 3), 3)}
    centre = draw.getrandbits(64)
    numbers |= {near(centre, draw.randint(0, 5)) for _ in range(150)}
    table = spark.createDataFrame([(signed(n),) for n in numbers], "fingerprint long").repartition(3)
    sizes = {1: 1, 2: 1 << 24, 3: 1 << 28}
    masks = segment_masks(sizes[together])
    assert len(masks) == {1: 3, 2: 10, 3: 20}[together]
    found = connected_components(fingerprint_links(table, masks=masks), "a", "b").collect()
    groups = {}
    for row in found:
        groups.setdefault(row["component"], set()).add(row["node"])
    expected = {}
    for number, least in slow_components(list(numbers)).items():
        expected.setdefault(least, set()).add(signed(number))
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_components_of_a_whole_table(spark):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    numbers = {i: slow_fingerprint(text) for i, text in docs.items()}
    label, least = slow_components(list(numbers.values())), {}
    for i in sorted(numbers, reverse=True):
        least[label[numbers[i]]] = i
    for row in document_components(spark, data_dir("odd")).collect():
        number = numbers[row["doc_id"]]
        assert (row["fingerprint"], row["component_id"]) == (f"{number:016x}", least[label[number]])
