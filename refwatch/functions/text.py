"""Text normalisation: Unicode-aware strip and per-letter-run title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and NBSP included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# Markers used while title-casing: the escape for an existing SOH character,
# and SOH followed by a space, inserted before every letter run that follows
# a non-letter.
_SOH = "\u0001"
_ESCAPED_SOH = "\u0001\u0002"
_RUN_MARK = "\u0001 "


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Spark's ``initcap`` only starts a word after a space; here any non-letter
    starts a new word, so ``walk-in`` gives ``Walk-In`` and ``3rd`` gives
    ``3Rd``, as Python's ``str.title`` does.  A space marker is inserted in
    front of each such letter run, ``initcap`` is applied and the markers are
    removed again (existing SOH characters are escaped first), so the whole
    expression stays inside generated code.
    """
    escaped = F.replace(c, F.lit(_SOH), F.lit(_ESCAPED_SOH))
    marked = F.regexp_replace(escaped, r"(\P{L})(\p{L})", "$1" + _RUN_MARK + "$2")
    unmarked = F.replace(F.initcap(marked), F.lit(_RUN_MARK), F.lit(""))
    return F.replace(unmarked, F.lit(_ESCAPED_SOH), F.lit(_SOH))


def title_case_sql(expr: str) -> str:
    """The same title case as a SQL expression over ``expr``."""
    escaped = f"replace({expr}, '{_SOH}', '{_ESCAPED_SOH}')"
    marked = f"regexp_replace({escaped}, '(\\\\P{{L}})(\\\\p{{L}})', '$1{_RUN_MARK}$2')"
    return f"replace(replace(initcap({marked}), '{_RUN_MARK}', ''), '{_ESCAPED_SOH}', '{_SOH}')"


def clean_label(c: Column) -> Column:
    """Strip, then title-case: the normal form of source, status and type labels."""
    return title_case(strip_text(c))


def pack_text(c: Column) -> Column:
    """Text as bytes, equal for equal text only; hexadecimal ids and hashes take half the room.

    The first byte tells how to read the others.  Meant for rows that are sent
    between executors; ``unpack_text`` gives back exactly the same text.
    """
    return F.when(c.rlike(r"^([0-9a-f]{2})+\z"), F.concat(F.lit(b"\x02"), F.unhex(c))).otherwise(
        F.concat(F.lit(b"\x01"), c.cast("binary"))
    )


def unpack_text(c: Column) -> Column:
    """The text that ``pack_text`` turned into bytes."""
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x02"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
