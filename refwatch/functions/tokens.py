"""Null tokens: text values that exports use to mean "missing"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The text values that CSV exports of the referral tables use for a missing
# value; they are the default NA markers of common dataframe readers.  A value
# matches only when it is exactly equal, case and padding included.
NULL_TOKENS = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def sql_text_list(values) -> str:
    """A SQL list of string literals, for one ``IN (...)`` expression built in a single call."""
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


_TOKEN_LIST = sql_text_list(NULL_TOKENS)


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_null_token(c: Column | str) -> Column:
    """True when the text is exactly one of NULL_TOKENS; null stays null."""
    if isinstance(c, str):
        return F.expr(f"{_sql_name(c)} IN ({_TOKEN_LIST})")
    return c.isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The text itself, or null when it is a null token."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_sql_name(c)} IN ({_TOKEN_LIST}) THEN NULL ELSE {_sql_name(c)} END")
    return F.when(~is_null_token(c), c)


def nullify_tokens(df: DataFrame) -> DataFrame:
    """Turn null tokens into nulls in every string column of ``df``."""
    return df.select(
        *[
            null_if_token(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
