"""Personal data, and terms that give it away, found and removed with built-in functions.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Co-occurrence over the whole corpus then estimates how strongly other terms
reveal them.  A document's protected entities are its exact values, the domains
of its e-mail addresses and the kinds of its values.  A term reveals an entity if
seeing the term leaves little of the entity's information open: the information
less the pointwise mutual information of both.  Such terms are protected as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.corpus import read_corpus, stored

# Possessive repeats keep matching linear.  A match starts at the first character of a run, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")

# Terms are words of four letters or more.
TERM = r"\p{L}{4,}+"
# A term is protected if it leaves at most so many bits of an entity's information open.
MAX_OPEN_BITS = 0.5
# Estimates start from so many imagined documents with the term, in which the entity is as frequent as anywhere.
PRIOR_DOCUMENTS = 1.5
# Entities in more than one of 2 ** 3 documents are no secret that a term could give away.
MIN_ENTITY_BITS = 3
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"  # in the order that sorts them


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and cast out of nines, adds up with the rest to tens."""

    def worth(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 1, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    worths = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(worths, F.lit(0), lambda total, x: total + x) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)


def _is_ip(value: Column) -> Column:
    # Leading zeros do not change a part; more than three digits after them exceed 255.
    parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda part: F.when(F.length(part) > 3, False).otherwise(part.cast("int") <= 255))


def _matches(text: Column, pattern: Column, kind: int, valid: Callable[[Column], Column] | None = None) -> Column:
    """Spans of a pattern's matches in code points, from the lengths of the texts between them."""
    found = F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1))

    def accepted(value: Column) -> Column:
        return value.isNotNull() & valid(value) if valid else value.isNotNull()

    # Pieces and matches alternate, so a running total of their lengths gives every start.
    walk = F.aggregate(
        F.arrays_zip(F.split(text, pattern).alias("piece"), found.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["piece"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(~accepted(x["value"]), acc["spans"])
            .otherwise(
                F.array_append(
                    acc["spans"],
                    F.struct(
                        (acc["at"] + F.length(x["piece"])).alias("start"),
                        F.lit(kind).alias("kind"),
                        (acc["at"] + F.length(x["piece"]) + F.length(x["value"])).alias("end"),
                        x["value"].alias("value"),
                    ),
                )
            )
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(F.regexp_like(text, pattern), walk).otherwise(F.array().cast(_SPANS))


def find_personal_data(text: Column) -> Column:
    """Spans (start, end, kind, value) of the four patterns, by start, then by kind; positions count code points."""
    none = F.array().cast(_SPANS)
    return F.sort_array(
        F.concat(
            F.when(F.contains(text, F.lit("@")), _matches(text, F.lit(EMAIL), 0)).otherwise(none),
            _matches(text, F.lit(IP), 1, _is_ip),
            _matches(text, F.lit(CARD), 2, _is_card),
            F.when(
                F.contains(text, F.lit("+")), _matches(text, F.lit(PHONE), 3, lambda v: F.length(_digits(v)).between(10, 15))
            ).otherwise(none),
        )
    )


def _terms(text: Column) -> Column:
    """The different terms of a text in lower case; those within e-mail addresses do not count."""
    around = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(around), F.lit(f"({TERM})"), F.lit(1)))


def _hashed_terms(text: Column) -> Column:
    return F.transform(_terms(text), lambda term: F.xxhash64(term))


def _entities(spans: Column) -> Column:
    """The exact values, the domains of e-mail addresses and the kinds among the spans of one document."""
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.array(s["value"], F.regexp_extract(s["value"], "@.*", 0), F.get(kinds, s["kind"])))
    return F.array_remove(F.array_distinct(F.flatten(named)), "")


def revealing_terms(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """``doc_id, terms``: hashes of the terms that give away personal data of the document they are in.

    ``docs`` (doc_id, text) are all documents, ``holders`` those with personal
    data, with their spans as ``found``.  Every document and its whole text
    count.
    """
    total = docs.count()
    # Fewer documents could not outweigh the imagined ones, so leaving rarer entities out changes nothing.
    share = 2.0**-MAX_OPEN_BITS
    enough = PRIOR_DOCUMENTS * (share - 2.0**-MIN_ENTITY_BITS) / (1 - share)
    held = holders.select("doc_id", F.explode(_entities(F.col("found"))).alias("entity"), _hashed_terms(F.col("text")).alias("terms"))
    frequent = held.groupBy("entity").agg(F.count("*").alias("n_entity"))
    frequent = frequent.where((F.col("n_entity") >= enough) & (F.col("n_entity") <= total / 2**MIN_ENTITY_BITS))
    held = held.join(frequent, "entity").select("doc_id", F.xxhash64("entity").alias("entity"), "n_entity", F.explode("terms").alias("term"))
    held = stored(held, "held-terms")
    both = held.groupBy("entity", "term").agg(F.count("*").alias("n_both"), F.first("n_entity").alias("n_entity")).where(F.col("n_both") >= enough)
    # Terms are counted before they are joined, and by their hashes, which are shorter.
    with_term = docs.select(F.explode(_hashed_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    given_term = (F.col("n_both") + PRIOR_DOCUMENTS * F.col("n_entity") / total) / (F.col("n_term") + PRIOR_DOCUMENTS)
    revealing = stored(both.join(with_term, "term").where(-F.log2(given_term) <= MAX_OPEN_BITS).select("entity", "term"), "terms")
    return held.join(revealing, ["entity", "term"], "left_semi").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))


def protected_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row: all that is to be removed, as (start, kind, end, value), by start, then kind.

    The first four of ``KINDS`` come from the patterns.  ``term`` marks every
    occurrence of a revealing term in the documents that hold the entity it
    reveals.  Spans may overlap.  Null and empty texts have none.  Rows of one
    ``doc_id`` must hold one text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.withColumn("found", find_personal_data(F.col("text")))
    # Only documents with personal data keep their text here.
    found = stored(found.withColumn("text", F.when(F.size("found") > 0, F.col("text"))), "personal")
    holders = found.where("text is not null").dropDuplicates(["doc_id"])
    words = F.filter(_terms(F.col("text")), lambda term: F.array_contains("terms", F.xxhash64(term)))
    whole_word = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    marked = holders.join(revealing_terms(docs, holders), "doc_id").select("doc_id", "text", whole_word.alias("pattern"))
    places = marked.select(F.col("doc_id").alias("_doc"), _matches(F.col("text"), F.col("pattern"), len(KINDS) - 1).alias("terms"))
    joined = found.select("doc_id", "found").join(places, F.col("doc_id") == F.col("_doc"), "left")
    spans = F.sort_array(F.concat("found", F.coalesce("terms", F.array().cast(_SPANS))))
    return joined.select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each protected span replaced by its kind in brackets; texts without any stay as they are.

    Where spans overlap, the first one is replaced and the rest of the others removed.
    In rows without a ``doc_id`` only what the patterns find is replaced.
    """
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def replace(acc: Column, span: Column) -> Column:
        between = F.substring("text", acc["at"] + 1, span["start"] - acc["at"])
        longer = F.concat(acc["parts"], F.array(between, F.get(names, span["kind"])))
        return F.struct(
            F.greatest(acc["at"], span["end"]).alias("at"),
            F.when(span["start"] < acc["at"], acc["parts"]).otherwise(longer).alias("parts"),
        )

    redacted = F.aggregate(
        "_spans",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        replace,
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring("text", acc["at"] + 1, F.length("text"))),
    )
    spans = protected_spans(docs).where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("_doc")).agg(F.first("spans").alias("_spans"))
    joined = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left")
    unnamed = F.when(F.col("doc_id").isNull() & F.col("text").isNotNull(), find_personal_data(F.col("text")))
    joined = joined.withColumn("_spans", F.coalesce("_spans", unnamed))
    return joined.withColumn("text", F.when(F.col("_spans").isNotNull(), redacted).otherwise(F.col("text"))).select(*docs.columns)


def _as_text(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    """Number of spans of one kind.  The function takes the span alone: a second argument would be its place in the array."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data and of terms that reveal it, for every document."""
    found = protected_spans(read_corpus(spark, data_dir))
    counts = [_count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)
    return found.select(
        "doc_id", *counts, F.sha2(_as_text(base), 256).alias("base_sha256"), _as_text(F.col("spans")).alias("spans")
    )
