"""The transducer against the tokenizers library, and packing as an exact partition of all tokens."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refwatch.llm.bpe import LibraryEncoder, WordEncoder, decode_ids, encode_documents, vocabulary_path
from refwatch.llm.packing import pack_documents, plan_sequences
from tests.llm.rows import ODD_TEXTS, documents, words


def test_encoders_equal_the_library():
    library = Tokenizer.from_file(vocabulary_path())
    random_ = random.Random(1)
    texts = [t for t in ODD_TEXTS if t] + ["It's 12½ o'clock<|endoftext|>Über ΣΑΣ İ ﬁ", "日本語 text"]
    texts += ["".join(random_.choices(letters, k=n)) for n in (60, 3000) for letters in ("a", "the", "inthanre", "-=")]
    for encoder in (WordEncoder(vocabulary_path()), LibraryEncoder(vocabulary_path())):
        for text in texts:
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
            assert encoder.decode(encoder.encode(text), chunk=7) == library.decode(ids, skip_special_tokens=False)


def test_documents_with_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, "hello world"]).withColumn("ids", F.lit("clash"))
    rows = {r["doc_id"]: r for r in encode_documents(docs).withColumn("back", decode_ids(F.col("ids"))).collect()}
    assert len(rows) == len(ODD_TEXTS) + 1
    assert rows[0]["n_tokens"] == rows[1]["n_tokens"] == 0
    assert rows[len(ODD_TEXTS)]["back"] == "hello</w> world</w>"


def test_packing_places_every_token_once(spark):
    docs = documents(spark, [*ODD_TEXTS, *[" ".join(words(n, n)) for n in range(1, 120, 3)]])
    capacity = 64
    total = encode_documents(docs).agg(F.sum(F.col("n_tokens") + 1)).first()[0]
    pieces = pack_documents(docs, capacity).toPandas().sort_values(["sequence_id", "offset"])
    assert pieces.length.sum() == total
    for _, sequence in pieces.groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= capacity
    assert pieces.sequence_id.nunique() <= -(-total // capacity) + 2
    assert pack_documents(docs.limit(0)).count() == 0


def test_smallest_piece_gives_way_to_two():
    # Greedily 6 + 3 leaves a gap of 1; the 3 gives way to 2 + 2.
    places = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(length for length, _, _, copies, sequence, _ in places if sequence == 0 for _ in range(copies)) == [2, 2, 6]
