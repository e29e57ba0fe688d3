"""Window, graph and profile operators against brute-force Python versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from refwatch.operators.graph import connected_components, shortest_generation
from refwatch.operators.joins import left_join
from refwatch.operators.report import add_row_id
from refwatch.operators.windows import previous_non_null, running_max_before, trailing_count


def test_trailing_count_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(20)}"
        at = base + dt.timedelta(seconds=rng.randrange(0, 40 * 86400))
        rows.append((f"r{i}", key, at))
    rows.append(("tie1", "hot", rows[0][2]))
    rows.append(("edge", "hot", rows[0][2] - dt.timedelta(days=7)))
    df = spark.createDataFrame(rows, "rid string, key string, at timestamp")
    got = {r.rid: r.window_count for r in trailing_count(df, "rid", "key", "at", 7 * 86400).collect()}
    for rid, key, at in rows:
        want = sum(1 for _, k, t in rows if k == key and at - dt.timedelta(days=7) <= t <= at)
        assert got[rid] == want, rid


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i * 3 + rng.randrange(3), None if i % 7 == 0 else rng.randrange(1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.seen for r in running_max_before(df, "id", "v", "seen", bucket_width=64).collect()}
    for i, _ in rows:
        prior = [v for j, v in rows if j < i and v is not None]
        assert got[i] == (max(prior) if prior else None)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_previous_non_null_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(700):
        key = "hot" if i % 3 == 0 else f"m{rng.randrange(15)}"
        a = None if rng.random() < 0.3 else rng.choice(["x", "y", "z"])
        b = None if i % 5 == 0 else str(rng.randrange(3))
        rows.append((key, i * 2 + rng.randrange(2), a, b))
    df = spark.createDataFrame(rows, "k string, id long, a string, b string")
    got = {r.id: (r.prev_a, r.prev_b) for r in previous_non_null(df, "k", "id", ["a", "b"], bucket_width=16).collect()}
    assert len(got) == len(rows)
    for key, i, _, _ in rows:
        earlier = sorted((j, a, b) for k, j, a, b in rows if k == key and j < i)
        want_a = next((a for _, a, _ in reversed(earlier) if a is not None), None)
        want_b = next((b for _, _, b in reversed(earlier) if b is not None), None)
        assert got[i] == (want_a, want_b), i


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 60)]
    edges += [(f"m{rng.randrange(80):03d}", f"m{rng.randrange(80):03d}") for _ in range(70)]
    edges += [("hub", f"h{i:03d}") for i in range(50)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components(edges)


def test_shortest_generation_matches_bfs(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "c"), ("y", "z"), ("z", "y"), ("a", "e"), ("e", "d")]
    df = spark.createDataFrame(edges, "src string, dst string")
    roots = spark.createDataFrame([("a",), ("x",)], "node string")
    got = {r.node: (r.generation, r.root_id) for r in shortest_generation(df, roots).collect()}
    assert got == {"a": (0, "a"), "x": (0, "x"), "b": (1, "a"), "e": (1, "a"), "c": (1, "x"), "d": (2, "a")}


def test_left_join_sends_no_copy_of_its_key(spark):
    left = spark.createDataFrame([("a", "x", 1), (None, "y", 2), ("b", "z", 3), ("b", "z", 3)], "k string, id string, v int")
    right = spark.createDataFrame([("b", 10), ("c", 20)], "k2 string, w int")
    joined = left_join(left, right.hint("merge"), "k", "k2", F.col("id"), matched_flag="found")
    assert sorted(map(tuple, joined.select("id", "v", "w", "found").collect())) == [("x", 1, None, False), ("y", 2, None, False), ("z", 3, 10, True), ("z", 3, 10, True)]
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat(") == 1 and "concat(" in next(line for line in plan.splitlines() if "Join LeftOuter" in line)


def test_row_ids_leave_rows_where_they_are(spark, tmp_path):
    spark.range(0, 1000, 1, 4).selectExpr("cast(id as string) as v").write.parquet(f"{tmp_path}/t")
    rows = spark.read.parquet(f"{tmp_path}/t").select("v", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("pos")).alias("o"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = add_row_id(rows, "o", "n")
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert [r.v for r in numbered.orderBy("n").collect()] == [str(i) for i in range(1000)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
