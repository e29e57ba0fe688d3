"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into units, and two random places between units part it into
prefix, middle and suffix.  The middle moves to the end, behind markers:

* psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

Spark draws the places from a hash of the document's id, so a repeated or
restarted job gives the same result.  The cutting itself runs on whole Arrow
batches: texts become lists of units, the lists are flattened with the number
of their text, every unit gets a role by its place in its text, and the units
of each role are put together again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refwatch.llm.corpus import read_corpus

SEED = 42
SHARE = 50  # percent of texts that are rearranged
SUFFIX_FIRST = 80  # percent of the rearranged texts that take the spm form
MARKERS = ("<P>", "<S>", "<M>")

# A byte that no UTF-8 text holds parts the units.  A unit is a run of other characters with the white space before it;
# white space at the end of a text is a unit of its own.
_CUT = b"\xff"
_UNIT_END = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])"
_NOTHING = pa.scalar(b"", pa.large_binary())
_PARTS = T.StructType(
    [
        T.StructField("n_units", T.LongType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()),
    ]
)


def _places(count: pa.Array, draw: pa.Array) -> np.ndarray:
    """A place from 0 to ``count``, both included."""
    return np.asarray(draw) % (np.asarray(count) + 1)


def _joined(units: pa.Array, counts: np.ndarray) -> pa.Array:
    """The texts made of ``counts`` units each, taken from ``units`` in order."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), units), _NOTHING)


def rearrange(texts: pa.Array, forms: pa.Array, draw1: pa.Array, draw2: pa.Array) -> pa.StructArray:
    """Units, lengths of prefix and middle, and the rearranged text; plain texts have no lengths and stay as they are."""
    raw = pc.fill_null(texts, "").cast(pa.large_binary())
    units = pc.split_pattern(pc.replace_substring_regex(raw, pattern=_UNIT_END, replacement=rb"\1" + _CUT + rb"\2"), _CUT)
    counts = pc.if_else(pc.equal(pc.binary_length(raw), 0), 0, pc.list_value_length(units)).cast(pa.int64())

    moved = pc.not_equal(forms, "plain")
    chosen, n = units.filter(moved), np.asarray(counts.filter(moved))
    first, second = (_places(n, draw.filter(moved)) for draw in (draw1, draw2))
    low, high = np.minimum(first, second), np.maximum(first, second)
    flat, parents = pc.list_flatten(chosen), np.asarray(pc.list_parent_indices(chosen))
    ordinals = np.arange(len(flat)) - (np.cumsum(n) - n)[parents]
    roles = (ordinals >= low[parents]).astype(np.int8) + (ordinals >= high[parents])
    sizes = (low, high - low, n - high)
    prefix, middle, suffix = (_joined(flat.filter(pa.array(roles == role)), size) for role, size in enumerate(sizes))

    p, s, m = (pa.scalar(marker.encode(), pa.large_binary()) for marker in MARKERS)
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, _NOTHING)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, _NOTHING)
    output = pc.if_else(pc.equal(forms.filter(moved), "psm"), psm, spm)

    def lengths(part: pa.Array) -> pa.Array:
        nothing = pa.nulls(len(raw), pa.int64())
        return pc.replace_with_mask(nothing, moved, pc.utf8_length(part.cast(pa.large_string())).cast(pa.int64()))

    texts = pc.replace_with_mask(raw, moved, output).cast(pa.large_string()).cast(pa.string())
    return pa.StructArray.from_arrays([counts, lengths(prefix), lengths(middle), texts], [f.name for f in _PARTS])


@F.arrow_udf(_PARTS)
def _rearranged(texts: pa.Array, forms: pa.Array, draw1: pa.Array, draw2: pa.Array) -> pa.Array:
    return rearrange(texts, forms, draw1, draw2)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four random numbers below 2 ** 32 from a document's id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = SEED, share: int = SHARE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text as ``output``.

    ``form`` is psm, spm, or plain for a text that stays as it is: one that
    was not drawn, an empty one, or one that holds a marker already.  Plain
    texts have no ``prefix_chars`` and ``middle_chars``.  A null text counts as
    empty.  Rows of one ``doc_id`` are cut by the same draws, and repeated rows
    stay.  Columns of the same names are replaced.  An empty table stays empty.
    """
    text = F.coalesce("text", F.lit(""))
    draw1, draw2, rearranged, order = _draws(F.col("doc_id"), seed)
    held = [F.contains(text, F.lit(marker)) for marker in MARKERS]
    plain = (text == "") | held[0] | held[1] | held[2] | (rearranged % 100 >= share)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    own = [c for c in docs.columns if c not in (*_PARTS.names, "form")]
    rows = docs.select(*own, form.alias("form"), _rearranged(text, form, draw1, draw2).alias("_parts"))
    return rows.select(*own, "form", "_parts.*")


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    parts = F.split(output, "|".join(MARKERS))
    psm, spm = (F.concat(*[F.get(parts, F.lit(i)) for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how its text was rearranged, with digests of the result and of the text restored from it."""
    moved = fill_in_middle(read_corpus(spark, data_dir).select("doc_id", "text"))
    return moved.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
