"""Scalar expressions on hand-picked values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from refwatch.functions import (
    first_number,
    null_if_token,
    parse_date_instant,
    parse_flag,
    parse_instant,
    resolve_zone,
    strip_text,
    title_case,
    to_local,
)
from refwatch.functions.text import pack_text, unpack_text


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_instant(spark):
    cases = {
        "2024-05-01T05:17:31Z": dt.datetime(2024, 5, 1, 5, 17, 31),
        "2024-05-01 05:17:31": dt.datetime(2024, 5, 1, 5, 17, 31),
        "2024-05-01T05:17:31.123Z": dt.datetime(2024, 5, 1, 5, 17, 31, 123000),
        "2024-05-01T05:17:31+07:00": dt.datetime(2024, 4, 30, 22, 17, 31),
        "2024-05-01": dt.datetime(2024, 5, 1),
        "2024-02-30T10:00:00Z": None,
        "2025-13-01": None,
        "12:30:00": None,
        "not recorded": None,
        "yesterday": None,
        "NaT": None,
        "2024-05-01T24:00:00Z": None,
        None: None,
    }
    assert _one_column(spark, list(cases), parse_instant) == list(cases.values())


def test_parse_date_instant(spark):
    cases = {"2025-01-01": dt.datetime(2025, 1, 1), "9999-12-31": dt.datetime(9999, 12, 31), "2025-02-30": None, "31/12/2025": None, "2025-1-01": None}
    assert _one_column(spark, list(cases), parse_date_instant) == list(cases.values())


def test_parse_flag(spark):
    values = ["TRUE", "False", "1", "0", "true", "yes", "tRuE", "t", "maybe", " True", None]
    assert _one_column(spark, values, parse_flag) == [True, False, True, False, True, None, None, None, None, None, None]


def test_first_number(spark):
    values = ["10 days", " 21 Days", "2.5 days", "-5 days", "1,000", "no reward", "1.5", None]
    assert _one_column(spark, values, first_number) == [10.0, 21.0, 2.5, 5.0, 1.0, None, 1.5, None]


def test_title_case_and_strip(spark):
    values = ["walk-in", "o'neil", "3rd club", "\tLEAD ", "Lead ", "TIDAK BERHASIL ", "on-line", ""]
    titled = _one_column(spark, values, lambda c: title_case(strip_text(c)))
    assert titled == ["Walk-In", "O'Neil", "3Rd Club", "Lead", "Lead", "Tidak Berhasil", "On-Line", ""]
    assert [v.title() for v in ["walk-in", "o'neil", "3rd club"]] == titled[:3]


def test_title_case_matches_python_on_awkward_text(spark):
    values = ["\u0001a b", "x\u0001 y", "a\u0001\u0002b", "École-été", "Σίσυφος-ΟΔΥΣΣΕΑΣ", "mcDONALD's", "a1b2c", "gmt+7"]
    assert _one_column(spark, values, title_case) == [v.title() for v in values]


def test_null_tokens(spark):
    values = ["", "null", "NULL", "N/A", "#N/A N/A", "-1.#QNAN", " null", "nul", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_if_token("v")).collect()]
    assert got == [None] * 6 + [" null", "nul", "x", None]


def test_zones_and_local_time(spark):
    rows = [
        ("Asia/Jakarta", dt.datetime(2024, 5, 1, 12, 17, 31)),
        ("Asia/Makassar", dt.datetime(2024, 5, 1, 13, 17, 31)),
        ("asia/jakarta", dt.datetime(2024, 5, 1, 12, 17, 31)),
        ("ASIA/MAKASSAR", dt.datetime(2024, 5, 1, 13, 17, 31)),
        (" Asia/Jakarta", dt.datetime(2024, 5, 1, 12, 17, 31)),
        ("UTC", dt.datetime(2024, 5, 1, 5, 17, 31)),
        ("Mars/Base", None),
        ("Asia/Bandung", None),
        ("GMT+7", None),
        ("+07:00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(z,) for z, _ in rows], "zone string").withColumn(
        "t", parse_instant(F.lit("2024-05-01T05:17:31Z"))
    )
    by_name = [r[0] for r in df.select(to_local(F.col("t"), resolve_zone("zone"))).collect()]
    by_column = [r[0] for r in df.select(to_local(F.col("t"), resolve_zone(F.col("zone")))).collect()]
    assert by_name == [e for _, e in rows]
    assert by_column == by_name


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-05-01T05:17:31Z",)], "s string").select(parse_instant(F.col("s")).alias("t"))
    expr = to_local(F.col("t"), F.lit("Asia/Jakarta")).cast("string")
    before = df.select(expr).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(expr).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == "2024-05-01 12:17:31"


def test_packed_text_comes_back_unchanged(spark):
    texts = ["84e057e6a0c7a938acf6bec4734c2a59", "84E0", "84e", "84e0\n", "", "nan", "\u0002", "é\u0000", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pack_text(F.col("t")).alias("p"))
    rows = df.select("t", unpack_text(F.col("p")), F.length("p")).collect()
    assert [r[1] for r in rows] == texts == [r[0] for r in rows]
    assert rows[0][2] == 17
