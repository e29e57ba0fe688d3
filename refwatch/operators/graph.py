"""Graph algorithms on edge DataFrames: connected components and multi-source BFS.

Both run as a loop of joins and grouped minimums; the driver only checks a
count per round.  Every round's result is stored in the session's shared
folder, which cuts the lineage and lets a lost executor recompute one round
instead of the whole history.  Grouped minimums combine partially before the
shuffle, so a hub vertex with a huge degree is reduced on each executor first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refwatch.session import new_run_dir

# The search keeps each round's nodes as a piece of its own, and joins the pieces into one after so many rounds.
_PIECES = 16


def _checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Spark's own checkpoint would keep the estimated size of its plan.  A join's estimate
    is the product of its sides', so over the rounds that number itself would
    outgrow the driver's memory.  Stored files have a size of their own.
    """
    path = new_run_dir(df.sparkSession, "graph")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): each node of ``edges`` labelled with the least node id of its component.

    Every node points to a label, at first itself.  Each round looks at the
    labels of the neighbours' labels and offers the least of them to the node
    and to the node it points to, so whole trees are hooked onto each other
    and flattened at once.  The number of rounds grows with the logarithm of
    a component's diameter; it has no limit.  Labels only decrease and stay
    inside the component, so at the end they are its least id.
    """
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = _checkpoint(both.distinct())
    labels = _checkpoint(both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        known = labels.join(parents, "label")
        least = both.join(known.select(F.col("node").alias("b"), "grand"), "b").groupBy(F.col("a").alias("node"))
        offers = known.join(least.agg(F.min("grand").alias("offer")), "node")
        lowest = F.least("offer", "grand")
        own = offers.select("node", lowest.alias("label"), F.col("label").alias("old"))
        hooked = offers.select(F.col("label").alias("node"), lowest.alias("label"), F.lit(None).alias("old"))
        step = own.unionByName(hooked).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        step = _checkpoint(step)
        labels = step.select("node", "label")
        if step.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def accumulated(start: DataFrame, step: Callable[[DataFrame], DataFrame], tolerance: float) -> DataFrame:
    """(node, value): ``start`` and all that follows from it when ``step`` passes values on again and again.

    ``step`` maps a table of nodes and values to what they pass on, in all less
    than it was.  The search ends when no node receives more than ``tolerance``,
    or when the last nodes pass nothing on.
    """
    passed = _checkpoint(start.select("node", "value"))
    pieces = [passed]
    while True:
        passed = _checkpoint(step(passed).where("value > 0"))
        most = passed.agg(F.max("value")).first()[0] or 0.0
        pieces.append(passed)
        total = reduce(DataFrame.unionByName, pieces).groupBy("node").agg(F.sum("value").alias("value"))
        if most <= tolerance:
            return total
        if len(pieces) > _PIECES:
            pieces = [_checkpoint(total)]


def shortest_generation(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, generation, root_id) by breadth-first search from all roots at once.

    ``edges`` has directed columns ``src``, ``dst``; ``roots`` a column
    ``node``.  A node's generation is its hop count from the nearest root,
    and root_id the least root among the nearest.  Each round expands the
    frontier by one hop and keeps only nodes not reached before.
    """
    frontier = _checkpoint(roots.select("node", F.lit(0).cast("bigint").alias("generation"), F.col("node").alias("root_id")))
    edges, pieces = _checkpoint(edges.select("src", "dst")), [frontier]
    while True:
        reached = reduce(DataFrame.unionByName, pieces)
        step = (
            frontier.join(edges.withColumnRenamed("src", "node"), "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("root_id").alias("root_id"), F.first("generation").alias("generation"))
            .select("node", (F.col("generation") + 1).alias("generation"), "root_id")
        )
        fresh = _checkpoint(step.join(reached.select("node"), "node", "left_anti"))
        if fresh.isEmpty():
            return reached
        pieces = [*pieces, fresh] if len(pieces) < _PIECES else [_checkpoint(reached.unionByName(fresh))]
        frontier = fresh


def _on_paths(edges: DataFrame) -> DataFrame:
    """The edges that something leads to and that lead on, as all edges of a circle do."""
    return edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi").join(
        edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"
    ).select("src", "dst")


def _spread(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, label): the least label among each node's own and those of all nodes that lead to it."""
    while True:
        offers = edges.join(labels.select(F.col("node").alias("src"), "label"), "src").select(F.col("dst").alias("node"), "label", F.lit(None).alias("old"))
        step = labels.select("node", "label", F.col("label").alias("old")).unionByName(offers).groupBy("node")
        step = _checkpoint(step.agg(F.min("label").alias("label"), F.max("old").alias("old")))
        labels = step.select("node", "label")
        if step.where("old is null or label < old").isEmpty():
            return labels


def directed_circles(edges: DataFrame) -> DataFrame:
    """(node, component): the largest sets of two or more nodes that all reach each other along ``src`` -> ``dst``.

    ``component`` is the least node.  Edges that cannot be part of a circle go
    first.  Then every node takes the least node that leads to it, and those of
    one label that also lead back to it are its circle.  The edges of finished
    circles are dropped, until none are left.  The number of rounds grows with
    the length of the longest path, not with the number of edges.
    """
    edges, found = _checkpoint(edges.select("src", "dst").where("src <> dst").distinct()), []
    while True:
        rest = _checkpoint(_on_paths(edges))
        if rest.count() < edges.count():
            edges = rest
            continue
        if edges.isEmpty():
            break
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        labels = _spread(edges, nodes.withColumn("label", F.col("node")))
        of = {end: labels.select(F.col("node").alias(end), F.col("label").alias(f"_{end}")) for end in ("src", "dst")}
        within = _checkpoint(edges.join(of["src"], "src").join(of["dst"], "dst").where("_src = _dst").select("src", "dst"))
        back = within.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        found.append(_spread(back, labels.where("node = label")))
        done = found[-1].select(F.col("node").alias("src"))
        edges = _checkpoint(within.join(done, "src", "left_anti").join(done.toDF("dst"), "dst", "left_anti").select("src", "dst"))
    circles = reduce(DataFrame.unionByName, found, edges.limit(0).toDF("node", "label"))
    large = circles.groupBy("label").count().where("count > 1").select("label")
    return circles.join(large, "label").select("node", F.col("label").alias("component"))
