"""CSV input and output with the quoting rules of spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from refwatch.functions.tokens import null_if_token

# Writer options: a field is quoted only when it holds a comma, quote or line
# break, quotes are doubled, empty text is an empty unquoted field and values
# are written untrimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV part files with one header line each.

    Booleans are written as ``True``/``False``; there is no index column.
    """
    cols = [
        F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
        if f.dataType.typeName() == "boolean"
        else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def csv_columns(spark: SparkSession, path: str, multi_line: bool = True) -> list[str]:
    """The column names in a CSV export's header line."""
    options = CSV_READ_OPTIONS | {"multiLine": str(multi_line).lower()}
    return spark.read.options(**options).csv(path).columns


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, with_order: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read a CSV export by header name: all text first, null tokens to null, then cast.

    Columns may come in any order and are found by the names in the header;
    a column that the export lacks is null, but the first one, the key, must
    be there.  Files of one folder must share their header.  Integer columns
    are cast only after null tokens are removed, so ``NA`` never turns a whole
    column into text.  Without line breaks inside fields, ``multi_line=False``
    lets Spark split large files.  ``with_order`` adds the stored position as
    (file, block start, increasing id), which sorts rows of one file in order.
    """
    names = csv_columns(spark, path, multi_line)
    if schema.fieldNames()[0] not in names:
        raise ValueError(f"{path} has no column {schema.fieldNames()[0]}")
    text_schema = StructType([StructField(name, StringType(), True) for name in names])
    options = CSV_READ_OPTIONS | {"multiLine": str(multi_line).lower()}
    raw = spark.read.schema(text_schema).options(**options).csv(path)
    cols = [
        (null_if_token(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ]
    if with_order:
        cols.append(
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("pos"),
            ).alias("_stored_order")
        )
    return raw.select(*cols)


def typed_by_values(df: DataFrame) -> DataFrame:
    """Text columns become bigint or double where all their values are such numbers; empty columns stay text."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    integer = {c: F.col(c).rlike("^-?[0-9]+$") & F.col(c).try_cast("bigint").isNotNull() for c in texts}
    whole = [F.bool_and(F.when(F.col(c).isNotNull(), integer[c])) for c in texts]
    number = [F.bool_and(F.col(c).rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")) for c in texts]
    found = df.agg(F.array(*whole).alias("whole"), F.array(*number).alias("number")).first()
    kinds = ["bigint" if w else "double" if n else "string" for w, n in zip(found["whole"], found["number"], strict=True)]
    return df.withColumns({c: F.col(c).cast(kind) for c, kind in zip(texts, kinds, strict=True)})
