"""Quality rules: basic text counts, and divergence from how a language is written.

A document's shares of character classes and of a language's commonest words
are compared with reference shares by Jensen-Shannon distance (square root of
the divergence in bits, 0 to 1).  Everything is computed inside one row with
built-in functions, so the job is a single scan without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.corpus import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Shares of characters in edited prose: letters in lower case, letters in upper case, digits, marks
# (. , ; : ! ? ' " ( ) - and the like), and symbols that prose hardly uses.  White space is left out.
CHARACTER_SHARES = {
    "de": (0.900, 0.055, 0.010, 0.034, 0.001),
    "en": (0.925, 0.030, 0.010, 0.034, 0.001),
    "es": (0.930, 0.025, 0.010, 0.034, 0.001),
    "fr": (0.925, 0.025, 0.010, 0.039, 0.001),
}
# The commonest words of each language with their rough shares of all words in prose.
COMMON_WORDS = {
    "de": {"der": 0.035, "die": 0.034, "und": 0.028, "in": 0.018, "den": 0.012, "das": 0.012, "von": 0.010, "zu": 0.010,
           "ist": 0.009, "mit": 0.009, "sich": 0.008, "des": 0.008, "auf": 0.008, "für": 0.008, "nicht": 0.008, "ein": 0.007},
    "en": {"the": 0.062, "of": 0.030, "and": 0.028, "to": 0.026, "a": 0.022, "in": 0.020, "is": 0.011, "that": 0.011,
           "for": 0.009, "it": 0.009, "was": 0.008, "on": 0.007, "with": 0.007, "as": 0.007, "are": 0.005, "this": 0.005},
    "es": {"de": 0.065, "la": 0.040, "que": 0.030, "el": 0.028, "en": 0.026, "y": 0.026, "a": 0.020, "los": 0.017,
           "se": 0.012, "del": 0.011, "las": 0.011, "un": 0.010, "por": 0.009, "con": 0.009, "no": 0.008, "una": 0.008},
    "fr": {"de": 0.048, "la": 0.028, "le": 0.025, "et": 0.024, "les": 0.020, "des": 0.018, "en": 0.015, "à": 0.015,
           "un": 0.012, "du": 0.012, "une": 0.010, "que": 0.010, "est": 0.009, "dans": 0.009, "qui": 0.008, "pour": 0.007},
}
# Shorter texts are not judged by divergence: their shares say little.
MIN_JUDGED_CHARACTERS = 200
MIN_JUDGED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.2
# A text without any common word has a distance of 0.35 (de) to 0.43 (es).
MAX_WORD_DISTANCE = 0.34


def jensen_shannon(shares: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance (base 2) of an array of shares from reference shares; both sum to 1."""

    def term(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        of_p = F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        return of_p + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), term)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def _with_rest(shares: Column) -> Column:
    """Shares followed by what they leave of 1."""
    rest = F.aggregate(shares, F.lit(1.0), lambda left, x: left - x)
    return F.concat(shares, F.array(F.greatest(rest, F.lit(0.0))))


def _count(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of ``WINDOW`` words that occur more than once in the text.

    Windows are compared by 64-bit hashes.  Only texts with an equal pair sort
    their windows; repeated ones become intervals whose union is measured.
    """
    hashes = F.transform("_words", lambda word: F.xxhash64(word))
    df = df.withColumn("_windows", F.when(F.col("n_words") >= WINDOW, hashes))
    width = 1
    while width < WINDOW:  # windows of 2, 4 and 8 words, each from two of half the width
        later = F.slice("_windows", width + 1, F.size("_windows"))
        pairs = F.zip_with("_windows", later, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        df = df.withColumn("_windows", F.slice(pairs, 1, F.size("_windows") - width))
        width *= 2
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    numbered = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(numbered)))
    # One pass over the sorted windows: a window repeats if a neighbour has its hash.
    def repeated(window: Column, i: Column) -> Column:
        around = [F.get("_sorted", i + step)["h"] == window["h"] for step in (-1, 1)]
        return F.coalesce(around[0], F.lit(False)) | F.coalesce(around[1], F.lit(False))

    df = df.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda w: w["i"])))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(
            (i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n")
        ),
        lambda acc: acc["n"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def _nearest(df: DataFrame, distances: dict[str, Column]) -> Column:
    """The distance from the row's own language, or the least of all where that is missing or unknown."""
    own = F.coalesce(*[F.when(F.col("lang") == lang, d) for lang, d in distances.items()])
    return F.coalesce(own, F.least(*distances.values())) if "lang" in df.columns else F.least(*distances.values())


def score_quality(docs: DataFrame) -> DataFrame:
    """Add the counts, both distances, ``base_failed`` and ``kept`` to every row of ``docs``.

    ``base_failed`` marks texts with under 20 words or with over 30 % of their
    words in repeated windows.  ``kept`` also asks that a text of some length
    is written like its language.  A null text counts as empty and fails.  A
    missing or unknown ``lang`` is compared with every language.  Columns of
    ``docs`` win over added ones of the same name only by being replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)))
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    df = _repeated_words(df)

    marks = F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")
    df = df.withColumn("_marks", marks).withColumn("_upper", F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")))
    df = df.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
    df = df.withColumn("n_symbols", _count("_marks", SYMBOLS).cast("long")).withColumn("_digits", _count("_marks", string.digits))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    df = df.withColumn("_lines", lines)
    df = df.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))

    # The shares of an empty text are null, and a null distance never rejects.
    odd = F.col("n_symbols") + F.length(F.regexp_replace("_marks", r"[\p{P}0-9#*$%&|<>]+", ""))
    plain = F.length("_marks") - F.col("_digits") - odd
    lower = F.col("word_chars") - F.length("_marks") - F.col("_upper")
    classes = [F.greatest(n / F.col("word_chars"), F.lit(0.0)) for n in (lower, F.col("_upper"), F.col("_digits"), plain, odd)]
    df = df.withColumn("_classes", F.when(F.col("word_chars") > 0, F.array(*classes)))
    by_characters = {lang: jensen_shannon(F.col("_classes"), q) for lang, q in CHARACTER_SHARES.items()}
    df = df.withColumn("character_distance", _nearest(df, by_characters))

    listed = sorted({w for words in COMMON_WORDS.values() for w in words})
    plain = F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\s]+", "")), r"\s+")
    df = df.withColumn("_common", F.filter(plain, lambda w: w.isin(listed)))

    def share(word: Column) -> Column:
        return (F.size("_common") - F.size(F.array_remove("_common", word))) / F.col("n_words")

    by_words = {}
    for lang, words in COMMON_WORDS.items():
        found = F.when(F.col("n_words") > 0, F.transform(F.array(*map(F.lit, words)), share))
        by_words[lang] = jensen_shannon(_with_rest(found), [*words.values(), 1 - sum(words.values())])
    df = df.withColumn("word_distance", _nearest(df, by_words))

    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    strange = (F.col("word_chars") >= MIN_JUDGED_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    foreign = (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    df = df.withColumn("base_failed", base_failed)
    df = df.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)) & ~F.coalesce(foreign, F.lit(False)))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    distances = ["character_distance", "word_distance"]
    return df.select(*[c for c in docs.columns if c not in {*added, *distances}], *added, *distances)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with the same columns."""
    # Filtering the stored verdicts keeps the optimiser from moving the filter below the steps that compute
    # them, which would nest and repeat these steps.
    judged = stored(score_quality(docs).select(*docs.columns, F.col("kept").alias("_kept")), "judged")
    return judged.where("_kept").select(*docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and the verdict for every document."""
    return score_quality(read_corpus(spark, data_dir).select("doc_id", "text", "lang")).drop("text", "lang")
