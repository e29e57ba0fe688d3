"""Circles of directed graphs against reachability in plain Python."""

from __future__ import annotations

import random

from refwatch.plans.networks import circles


def expected_circles(edges: set[tuple[str, str]]) -> set[tuple]:
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
        after.setdefault(b, set())

    def reach(start: str) -> set[str]:
        seen, left = set(), [start]
        while left:
            new = after[left.pop()] - seen
            seen |= new
            left += new
        return seen

    reached = {node: reach(node) for node in after}
    out = set()
    for node in after:
        circle = {other for other in reached[node] if node in reached[other]} | {node}
        if len(circle) > 1:
            out.add((node, min(circle), len(circle), sum(a in circle and b in circle and a != b for a, b in edges)))
    return out


def test_circles_of_many_shapes(spark):
    draw = random.Random(4)
    edges = {(f"long{i:02d}", f"long{(i + 1) % 9:02d}") for i in range(9)}
    edges |= {(f"chain{i}", f"chain{i + 1}") for i in range(4)} | {("long07", "chain0")}
    edges |= {("hub", f"spoke{i:03d}") for i in range(200)} | {(f"spoke{i:03d}", "hub") for i in range(0, 200, 3)}
    edges |= {(f"d{draw.randrange(20):02d}", f"d{draw.randrange(20):02d}") for _ in range(40)} | {("self", "self"), ("a", "b"), ("b", "a")}
    table = spark.createDataFrame([*edges, ("a", "b")], "src string, dst string").repartition(3)
    assert {tuple(r) for r in circles(table).collect()} == expected_circles(edges)
    assert circles(table.where("src = 'self' or src like 'chain%'")).collect() == []
