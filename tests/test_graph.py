"""Graph searches on long chains, where a step-by-step spread of labels would need as many rounds as nodes."""

from __future__ import annotations

import random

from refwatch.operators import graph


def test_long_random_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    order = list(range(1000))
    random.Random(4).shuffle(order)
    pairs = [*zip(order, order[1:], strict=False), (2000, 2001)]
    rounds = []
    keep = graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: rounds.append(1) or keep(df))
    found = dict(graph.connected_components(spark.createDataFrame(pairs, "src int, dst int")).collect())
    assert found == {node: 0 for node in order} | {2000: 2000, 2001: 2000}
    assert len(rounds) <= 16


def test_generations_beyond_one_batch_of_pieces(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 40)], "src int, dst int")
    roots = spark.createDataFrame([(0,), (50,)], "node int")
    found = {r["node"]: (r["generation"], r["root_id"]) for r in graph.shortest_generation(edges, roots).collect()}
    assert found == {i: (i, 0) for i in range(40)} | {40: (1, 50), 50: (0, 50)}


def test_estimated_sizes_stay_small_over_the_rounds(spark, monkeypatch):
    sizes, keep = [], graph._checkpoint

    def watched(df):
        out = keep(df)
        sizes.append(int(str(out._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())))
        return out

    monkeypatch.setattr(graph, "_checkpoint", watched)
    edges = spark.createDataFrame([(f"n{i}", f"n{(i + 1) % 6}") for i in range(6)] + [("n0", "end")], "src string, dst string")
    assert graph.directed_circles(edges).count() == 6
    assert len(sizes) > 8 and max(sizes) < 1 << 20
