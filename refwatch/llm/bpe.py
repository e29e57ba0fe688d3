"""Byte-pair encoding as a bounded-lookahead transducer, and incremental decoding.

A merge list decides each token boundary from a bounded stretch of text to
its right.  ``MergeList.lookahead`` computes that bound from the merges, so
``MergeList.transduce`` can emit a token as soon as the bound has been read
behind it and never holds more than a fixed number of symbols, however long
the word.  Decoding feeds token bytes through an incremental UTF-8 decoder.

Encoded ids travel as binary columns of little-endian unsigned 32-bit
integers: the layout that training loaders map into memory, and one that
Spark's own ``substring``, ``crc32`` and ``sha2`` can work on.
"""

from __future__ import annotations

import codecs
import itertools
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refwatch.llm.corpus import read_corpus

WORD_VOCABULARY = "word_bpe_49k.json"
# Pieces of text up to this many characters are remembered with their ids.
_REMEMBERED_LENGTH = 64
_REMEMBERED_PIECES = 600_000
_REMEMBERED_WORDS = 600_000
# Symbols read beyond the lookahead before the transducer merges again.
_STRIDE = 256
# str.split() also splits at these four separators, which the vocabularies' patterns take for symbols.
_ODD_SPACE = re.compile(r"[\x1c-\x1f]")
_NOT_SPACE = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")

# Latin text up to U+024F needs no normalisation but lower case, and three classes: letters, single digits, the rest.
_BEYOND_LATIN = re.compile(r"[^\x00-\u024f]")
_LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|[_\x1c-\x1f])+")


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte: itself where printable, else the next free one from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(zip((b for b in range(256) if b not in printable), range(256, 512), strict=False))


_BYTE_CHARACTERS = _byte_characters()


class MergeList:
    """Ranked merges over symbols: single characters, the last one of a word with a suffix."""

    def __init__(self, merges: Iterable[tuple[str, str]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Symbols right of a boundary that settle whether a merge ever crosses it.

        A merge (u, v) fires at a boundary only if v forms right of it and is
        still whole at that time.  Only an earlier merge whose left part is v,
        or one of the parts v ends with while it forms, can take it away, and
        that merge needs its own right side.  Taking merges by rank therefore
        gives reach(u, v) = |v| + the greatest reach among such earlier merges.
        """
        size: dict[str, int] = {}
        last_part: dict[str, str] = {}
        reach: dict[str, int] = {}  # by left part: greatest reach of the merges seen so far
        most = 1
        for left, right in self.ranks:
            contested, part = 0, right
            while part:
                contested = max(contested, reach.get(part, 0))
                part = last_part.get(part, "")
            own = size.get(right, 1) + contested
            reach[left] = max(reach.get(left, 0), own)
            size[left + right] = size.get(left, 1) + size.get(right, 1)
            last_part.setdefault(left + right, right)
            most = max(most, own)
        return most

    def merge(self, symbols: list[str]) -> list[str]:
        """The tokens after all merges: lowest rank first, leftmost first among equals."""
        tokens, rank, never = list(symbols), self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:], strict=False)]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), never)
        return tokens

    def transduce(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, each emitted once no later symbol can change it."""
        source, most = iter(symbols), 2 * self.lookahead + _STRIDE
        held = list(itertools.islice(source, most))
        while len(held) == most:
            done = 0
            for token in self.merge(held):
                if done + len(token) > most - self.lookahead:
                    break
                yield token
                done += len(token)
            held = held[done:] + list(itertools.islice(source, done))
        yield from self.merge(held)


class _Remembered(dict):
    """Text -> ids as bytes, encoded on first use; forgets everything when full."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(text) <= _REMEMBERED_LENGTH:
            if len(self) >= self._most:
                self.clear()
            self[text] = ids
        return ids


class WordEncoder:
    """Encoder and decoder for a word-level byte BPE vocabulary file.

    The file fixes the vocabulary, the merges, the suffix that marks a word's
    last symbol and the special tokens, which are found in the raw text
    first.  Words are cut here for Latin script, and by the tokenizers library
    for all other text, so every character falls in the class it gives it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self._normal, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.merges = MergeList(tuple(m) for m in model["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = model["vocab"] | self.special
        self._token_bytes = {i: token.encode() for token, i in self.ids.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._words = _Remembered(self._encode_word, _REMEMBERED_WORDS)
        self._pieces = _Remembered(self._encode_piece, _REMEMBERED_PIECES)

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word, spelled in the vocabulary's byte characters."""
        symbols = itertools.chain(word[:-1], (word[-1] + self.suffix,))
        found = [self.ids[token] for token in self.merges.transduce(symbols)]
        return struct.pack(f"<{len(found)}I", *found)

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text without white space: one word, or words, marks and digits in a row."""
        ascii_only = piece.isascii()
        if ascii_only and piece.isalpha():
            return self._words[piece.lower()]
        if not ascii_only and _BEYOND_LATIN.search(piece):
            return b"".join(self._words[word] for word, _ in self._split(self._normal(piece)))
        words = _LATIN_WORDS.findall(piece.lower())
        if not (ascii_only and piece.isprintable()):
            words = [word.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for word in words]
        return b"".join(map(self._words.__getitem__, words))

    def _encode_plain(self, text: str) -> bytes:
        pieces = _NOT_SPACE.findall(text) if _ODD_SPACE.search(text) else text.split()
        return b"".join(map(self._pieces.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if "<|" not in text:
            return self._encode_plain(text)
        return b"".join(
            struct.pack("<I", self.special[part]) if part in self.special else self._encode_plain(part)
            for part in self._special.split(text)
        )

    def decode(self, ids: bytes, chunk: int = 65_536) -> str:
        """Tokens separated by single spaces, as a vocabulary without a decoder rule spells them.

        Bytes go through an incremental UTF-8 state machine chunk by chunk, so
        a character cut by a chunk's end is completed by the next one.
        """
        machine, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        numbers = np.frombuffer(ids, dtype="<u4")
        for start in range(0, len(numbers), chunk):
            part = b" ".join(map(self._token_bytes.__getitem__, numbers[start : start + chunk].tolist()))
            out.append(machine.decode(b" " + part if start else part))
        return "".join(out) + machine.decode(b"", final=True)


class LibraryEncoder(WordEncoder):
    """The same ids with words merged by the tokenizers library: faster, for jobs that only need the ids."""

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenize = Tokenizer.from_file(path).model.tokenize

    def _encode_word(self, word: str) -> bytes:
        found = [token.id for token in self._tokenize(word)]
        return struct.pack(f"<{len(found)}I", *found)


@lru_cache(maxsize=2)
def load_encoder(path: str, kind: type[WordEncoder] = WordEncoder) -> WordEncoder:
    """The encoder of a vocabulary file, built once per Python worker."""
    return kind(path)


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def encode_text(text: Column, vocabulary: str | None = None, kind: type[WordEncoder] = WordEncoder) -> Column:
    """Binary column of token ids; a null text has no tokens."""
    path = vocabulary_path(vocabulary)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = load_encoder(path, kind)
        return pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, vocabulary: str | None = None) -> Column:
    """Text column of binary token ids."""
    path = vocabulary_path(vocabulary)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        encoder = load_encoder(path)
        return pd.Series([encoder.decode(i) for i in rows], dtype=object)

    return decode(F.coalesce(ids, F.lit(b"")))


def encode_documents(
    docs: DataFrame, vocabulary: str | None = None, kind: type[WordEncoder] = WordEncoder
) -> DataFrame:
    """``doc_id, ids, n_tokens`` for every row of ``docs``.

    Null and empty texts have no tokens; repeated rows give repeated results;
    other columns of ``docs`` are ignored, whatever their names.
    """
    encoded = docs.select("doc_id", encode_text(F.col("text"), vocabulary, kind).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both, to compare corpora across systems."""
    encoded = encode_documents(read_corpus(spark, data_dir))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids")), 256).alias("decoded_sha256"),
    )
