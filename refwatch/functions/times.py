"""Instants, dates and per-row time zones.

Raw times are ISO-8601 text in UTC.  An instant is kept as ``timestamp``; a
local wall clock as ``timestamp_ntz``, because a row's zone is data, not a
session setting.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from refwatch.functions.text import strip_text, title_case, title_case_sql
from refwatch.functions.tokens import sql_text_list

# yyyy-MM-dd, optionally T or space and HH:mm:ss[.fraction], optionally Z or +HH:MM / -HH:MM.
_INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?(Z|[+-]\d{2}:\d{2})?$"
_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Names in the IANA database that the JVM's zone rules cannot load.
_JVM_UNLOADABLE = frozenset({"Factory", "ROC", "localtime"})


def parse_instant(c: Column) -> Column:
    """ISO-8601 text -> UTC instant; anything malformed or impossible -> null.

    The text must start with a real calendar date; a time, fraction and offset
    are optional.  Text without an offset is read as UTC.  One regular
    expression checks the shape; plain string functions then split off the
    offset (``Z`` when there is none) and supply a midnight time to a bare
    date, so the cast never depends on the session time zone.
    """
    n = F.length(c)
    has_z = c.endswith("Z")
    has_offset = (n >= 16) & c.substr(n - 5, F.lit(1)).isin("+", "-") & (c.substr(n - 2, F.lit(1)) == ":")
    body = F.when(has_z, c.substr(F.lit(1), n - 1)).when(has_offset, c.substr(F.lit(1), n - 6)).otherwise(c)
    offset = F.when(has_offset, c.substr(n - 5, F.lit(6))).otherwise(F.lit("Z"))
    stamp = F.when(F.length(body) == 10, F.concat(body, F.lit("T00:00:00"))).otherwise(body)
    return F.when(c.rlike(_INSTANT_PATTERN), F.concat(stamp, offset).try_cast("timestamp"))


def parse_date_instant(c: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date -> the instant at midnight UTC; otherwise null."""
    return F.when(c.rlike(_DATE_PATTERN), F.concat(c, F.lit("T00:00:00Z")).try_cast("timestamp"))


@functools.lru_cache(maxsize=1)
def usable_zone_names() -> tuple[str, ...]:
    """IANA zone names (links such as ``UTC`` included) that Spark can convert to."""
    return tuple(sorted(set(zoneinfo.available_timezones()) - _JVM_UNLOADABLE))


@functools.lru_cache(maxsize=1)
def _zone_list_sql() -> str:
    return sql_text_list(usable_zone_names())


def resolve_zone(c: Column | str) -> Column:
    """The zone name a raw zone text stands for, or null when it is unusable.

    The stripped text is tried first, then its title-cased form, so
    ``asia/jakarta`` resolves to ``Asia/Jakarta`` while ``GMT+7``, ``+07:00``,
    empty text and unknown names resolve to null.  Given a column name, the
    zone list is sent to Spark as one SQL expression (Catalyst turns it into
    a hash-set lookup); given a Column, one literal per zone name is built.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        stripped = f"regexp_replace({name}, '(?U)^\\\\s+|\\\\s+$', '')"
        titled = title_case_sql(stripped)
        zones = _zone_list_sql()
        return F.expr(
            f"CASE WHEN {stripped} IN ({zones}) THEN {stripped} WHEN {titled} IN ({zones}) THEN {titled} END"
        )
    names = usable_zone_names()
    stripped = strip_text(c)
    titled = title_case(stripped)
    return F.when(stripped.isin(*names), stripped).when(titled.isin(*names), titled)


def to_local(instant: Column, zone: Column) -> Column:
    """Wall clock (``timestamp_ntz``) of ``instant`` in the resolved ``zone``.

    ``zone`` must already be resolved (see ``resolve_zone``); null instant or
    zone gives null.  The instant is first read on the session clock and
    converted from there, which makes the result independent of the session
    time zone.
    """
    return F.when(
        instant.isNotNull() & zone.isNotNull(),
        F.convert_timezone(F.current_timezone(), zone, instant.cast("timestamp_ntz")),
    )


def format_wall_clock(c: Column) -> Column:
    """Wall clock as ``yyyy-MM-dd HH:mm:ss`` (fraction dropped); null stays null."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def format_instant_utc(c: Column) -> Column:
    """An instant as UTC text ``yyyy-MM-dd HH:mm:ss[.fraction]`` without trailing zeros."""
    wall = to_local(c, F.lit("UTC"))
    frac = F.regexp_replace(F.date_format(wall, "SSSSSS"), "0+$", "")
    return F.when(
        c.isNotNull(),
        F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit(""))),
    )
