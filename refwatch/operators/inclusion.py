"""Columns of any tables that share values, found by grouping all values once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refwatch.functions.tokens import is_null_token

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _row_hash(df: DataFrame) -> Column:
    """Tells rows apart; the flags are needed because a null leaves the hash as it was."""
    return F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])


def _cells(df: DataFrame, first: int) -> tuple[DataFrame, list[str]]:
    """``column, is_text, value, row`` of all text and whole-number cells, and the names of their columns, from number ``first`` on."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (T.StringType, *_WHOLE))]
    cells = [
        F.struct(
            F.lit(first + i).alias("column"),
            F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
            F.col(f"`{f.name}`").cast("string").alias("value"),
        )
        for i, f in enumerate(fields)
    ]
    rows = df.select(_row_hash(df).alias("row"), F.explode(F.array(*cells)).alias("_cell")).select("_cell.*", "row")
    return rows.where("value is not null"), [f.name for f in fields]


def shared_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every ordered pair of different columns that have a value in common, in one table or two.

    ``from_values`` counts the first column's distinct values and
    ``shared_values`` those that the second one holds too.  ``to_unique`` tells
    whether each value of the second stands in one row only, copies of a row
    aside.  Text is compared with text and whole numbers with whole numbers;
    nulls and null tokens do not count.

    Each value is grouped once with the set of columns that hold it.  There are
    few different sets, and pairs are only made of those.
    """
    columns: list[tuple[int, str, str]] = []
    parts = []
    for table, df in tables.items():
        cells, names = _cells(df, len(columns))
        columns += [(len(columns) + i, table, name) for i, name in enumerate(names)]
        parts.append(cells)
    cells = reduce(DataFrame.unionByName, parts).where(~(F.col("is_text") & is_null_token("value")))
    values = cells.groupBy("is_text", "value", "column").agg((F.min("row") == F.max("row")).alias("unique"))
    held = values.groupBy("is_text", "value").agg(F.sort_array(F.collect_list(F.struct("column", "unique"))).alias("held"))
    sets = held.groupBy("held").agg(F.count("*").alias("n"))
    pairs = sets.select("n", "held", F.explode("held.column").alias("from")).select("n", "from", F.explode("held").alias("to"))
    pairs = pairs.groupBy("from", F.col("to.column").alias("to")).agg(F.sum("n").alias("shared"), F.bool_and("to.unique").alias("unique"))

    # A column paired with itself shares all its values.
    own = pairs.where(F.col("from") == F.col("to")).select(F.col("from").alias("number"), F.col("shared").alias("values"), "unique")
    names = cells.sparkSession.createDataFrame(columns, "number int, table string, column string").join(own, "number")
    ends = {
        side: names.select(*[F.col(c).alias(f"{side}_{c}") for c in ("number", "table", "column", "values", "unique")]) for side in ("from", "to")
    }
    linked = pairs.where(F.col("from") != F.col("to")).select(F.col("from").alias("from_number"), F.col("to").alias("to_number"), "shared")
    return linked.join(ends["from"], "from_number").join(ends["to"], "to_number").select(
        "from_table",
        "from_column",
        "to_table",
        "to_column",
        "from_values",
        F.col("shared").alias("shared_values"),
        (F.col("shared") / F.col("from_values")).alias("share"),
        "to_unique",
    )
