"""Column expressions shared by every job; all evaluate inside the JVM."""

from refwatch.functions.flags import parse_flag
from refwatch.functions.numbers import first_number
from refwatch.functions.text import strip_text, title_case
from refwatch.functions.times import (
    format_wall_clock,
    parse_date_instant,
    parse_instant,
    resolve_zone,
    to_local,
    usable_zone_names,
)
from refwatch.functions.tokens import NULL_TOKENS, is_null_token, null_if_token, nullify_tokens

__all__ = [
    "NULL_TOKENS",
    "first_number",
    "format_wall_clock",
    "is_null_token",
    "null_if_token",
    "nullify_tokens",
    "parse_date_instant",
    "parse_flag",
    "parse_instant",
    "resolve_zone",
    "strip_text",
    "title_case",
    "to_local",
    "usable_zone_names",
]
