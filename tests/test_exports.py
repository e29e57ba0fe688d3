"""CSV round trip: the cell comparison against a Python version, and the real tables coming back whole."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from refwatch.plans.exports import _roundtrip_counts, csv_ingest_roundtrip
from tests.conftest import data_dir


def _sort_key(row):
    return tuple((v is not None, v) for v in row)


def _brute_force(stored, read):
    s, r = Counter(stored), Counter(read)
    left, right = defaultdict(list), defaultdict(list)
    for row, n in (s - r).items():
        left[row[0]] += [row] * n
    for row, n in (r - s).items():
        right[row[0]] += [row] * n
    cells = 0
    for key in set(left) | set(right):
        a, b = sorted(left[key], key=_sort_key), sorted(right[key], key=_sort_key)
        for x, y in zip(a, b):
            cells += sum(1 for u, v in zip(x, y) if u != v)
        cells += abs(len(a) - len(b)) * len(stored[0])
    return cells


def test_roundtrip_counts_match_python(spark):
    stored = [("hot", 1, "a")] * 50 + [("hot", 2, None), ("k1", 3, "x"), ("k1", 3, "y"), ("k2", 4, "z"), (None, 5, "n")]
    read = [("hot", 1, "a")] * 48 + [("hot", 1, "b"), ("hot", 2, "q"), ("k1", 3, "x"), ("k3", 6, "w"), (None, 5, "n")]
    schema = "k string, v long, t string"
    got = _roundtrip_counts(spark.createDataFrame(stored, schema), spark.createDataFrame(read, schema), "t").collect()[0]
    assert got.rows_read == len(read)
    assert got.columns_read == 3
    assert got.mismatched_values == _brute_force(stored, read)


def test_identical_tables_have_no_mismatches(spark):
    rows = [("a", 1, None)] * 5 + [("b", None, "x")]
    df = spark.createDataFrame(rows, "k string, v long, t string")
    got = _roundtrip_counts(df, df, "t").collect()[0]
    assert (got.rows_read, got.mismatched_values) == (6, 0)


def test_equal_rows_are_counted_in_one_shuffle(spark, monkeypatch):
    df = spark.createDataFrame([(f"{i:032x}", i, "x y") for i in range(20)], "k string, v long, t string")
    plans, collect = [], type(df).collect

    def watched(frame):
        rows = collect(frame)
        plans.append(frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return rows

    monkeypatch.setattr(type(df), "collect", watched)
    counts = _roundtrip_counts(df, df, "t")
    monkeypatch.undo()
    assert counts.collect()[0].rows_read == 20
    assert plans[0].count("hashpartitioning") == 1 and "Join" not in plans[0]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables_survive_csv(spark, folder):
    rows = csv_ingest_roundtrip(spark, data_dir(folder)).collect()
    assert len(rows) == 7
    assert all(r.mismatched_values == 0 and r.rows_read > 0 for r in rows)
