"""Boolean flags stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact spellings read as a flag; anything else (yes, t, maybe, padded or
# mixed-case forms) is unknown.
TRUE_TOKENS = ("true", "True", "TRUE", "1")
FALSE_TOKENS = ("false", "False", "FALSE", "0")


def parse_flag(c: Column) -> Column:
    """true / false for the exact tokens above, null otherwise."""
    return F.when(c.isin(*TRUE_TOKENS), F.lit(True)).when(c.isin(*FALSE_TOKENS), F.lit(False))
