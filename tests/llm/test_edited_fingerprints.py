"""Fingerprints of whole texts and of their edited versions against plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from refwatch.llm.winnowing import GRAM, WINDOW, edited_fingerprints, gram_hashes
from tests.conftest import data_dir


def kept_hashes(text: str) -> list[int]:
    """Hashes kept for a text, one window at a time, each once."""
    if not text:
        return []
    characters = np.array([*map(ord, text)] + [0] * (GRAM - len(text)), dtype=np.uint32)
    hashes = [int(h) >> 24 for h in gram_hashes(characters)]
    places = range(max(len(hashes) - WINDOW + 1, 1))
    kept = [min((hashes[i], -i) for i in range(start, min(start + WINDOW, len(hashes)))) for start in places]
    return [*dict.fromkeys(h for h, _ in kept)]


def test_whole_table(spark):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    ids = sorted(docs, reverse=True)
    rows = {r["doc_id"]: r for r in edited_fingerprints(spark, data_dir("odd")).collect()}
    assert rows.keys() == docs.keys()
    # Every tenth document is spelled out; the plain version is slow.
    for place in range(0, len(ids), 10):
        text, after = docs[ids[place]], docs[ids[(place + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own, changed, following = (kept_hashes(t) for t in (text, edited, after))
        row = rows[ids[place]]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == " ".join(f"{h:X}" for h in own)
        assert row["edited_fingerprint"] == " ".join(f"{h:X}" for h in changed)
        for name, other in (("near_edited", changed), ("near_next", following)):
            union = set(own) | set(other)
            assert row[name] == pytest.approx(len(set(own) & set(other)) / len(union) if union else 1.0)
