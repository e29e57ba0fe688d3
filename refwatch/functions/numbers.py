"""Numbers embedded in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_number(c: Column) -> Column:
    """First run of ASCII digits, with an optional dot and digits, as a double.

    ``'14 days'`` gives 14.0, ``'2.5 days'`` 2.5, ``'-5 days'`` 5.0 and text
    without digits null.
    """
    return F.regexp_extract(c, r"[0-9]+(\.[0-9]+)?", 0).try_cast("double")
