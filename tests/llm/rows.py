"""Small document tables for the tests: all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int) -> list[str]:
    random_ = random.Random(seed)
    return ["".join(random_.choices("abcdefghiklmnoprstu", k=random_.randint(3, 8))) for _ in range(n)]


def documents(spark, texts: list[str | None]):
    rows = [(i, t, "en" if i % 3 else None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\n", "one", "é" * 5000, "same line\nsame line", "same line\nsame line", "a\x1cb\x00c", "x " * 3000]
