"""Referral networks: who referred whom among members, and rings of linked referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.text import pack_text, unpack_text
from refwatch.operators.graph import accumulated, connected_components, directed_circles, shortest_generation
from refwatch.plans.audit import packed_transaction_links
from refwatch.plans.context import ReferralData
from refwatch.plans.profiling import materialize

# Share of a member's influence that goes to those who referred them.
PASSED_ON = 0.85
_TOLERANCE = 1e-5


def member_edges(data: ReferralData) -> DataFrame:
    """Distinct directed edges (src, dst): member src referred someone whose phone is member dst's."""
    members = data.clean["user_logs"]
    nodes = members.select(F.col("user_id").alias("src")).where(F.col("src").isNotNull()).distinct()
    phone_owners = (
        members.where(F.col("phone_number").isNotNull() & F.col("user_id").isNotNull())
        .select(F.col("phone_number").alias("referee_phone"), F.col("user_id").alias("dst"))
        .distinct()
    )
    refs = data.clean["user_referrals"].where(F.col("referrer_id").isNotNull() & F.col("referee_phone").isNotNull())
    refs = refs.select(F.col("referrer_id").alias("src"), "referee_phone").distinct()
    edges = refs.join(phone_owners, "referee_phone").join(nodes, "src", "left_semi")
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def referral_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members grouped into networks joined by referring someone who became a member."""
    data = ReferralData(spark, data_dir)
    edges = member_edges(data)
    comps = connected_components(edges)
    undirected = edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    edge_counts = undirected.join(comps.withColumnRenamed("node", "u"), "u").groupBy("component").agg(
        F.count(F.lit(1)).alias("edges")
    )
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").join(edge_counts, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size", "edges"
    )


def referral_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generations between each referred member and the nearest member who was never referred."""
    data = ReferralData(spark, data_dir)
    edges = member_edges(data)
    targets = edges.select(F.col("dst").alias("node")).distinct()
    roots = edges.select(F.col("src").alias("node")).distinct().join(targets, "node", "left_anti")
    reached = shortest_generation(edges, roots)
    out = targets.join(reached, "node", "left")
    return out.select(F.col("node").alias("user_id"), "generation", "root_id")


def shared_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of referrals sharing a referee, a referee phone or a transaction.

    Each shared value is turned into a star: every referral holding it is
    linked to the least referral holding it (a grouped minimum that combines
    partially, never all pairs).  Values held by one referral link nothing
    and drop out, so the graph that is iterated holds only referrals that
    share something, and its paths are half as long as through value nodes.
    Clusters are the connected components of those stars.  Ids are packed
    throughout, and packed ids sort differently from text, so the least id of a
    cluster is looked up at the end.
    """
    data = ReferralData(spark, data_dir)
    ids = ("referral_id", "referee_id", "referee_phone", "referrer_id")
    refs = data.clean["user_referrals"].select(*[pack_text(F.col(c)).alias(c) for c in ids])
    links = packed_transaction_links(data).select("referral_id", "transaction_key")
    attrs = refs.select("referral_id", "referee_id", "referee_phone").join(links, "referral_id", "left")
    held = (
        attrs.select("referral_id", F.concat(F.lit(b"i"), F.col("referee_id")).alias("value"))
        .unionByName(attrs.select("referral_id", F.concat(F.lit(b"p"), F.col("referee_phone")).alias("value")))
        .unionByName(attrs.select("referral_id", F.concat(F.lit(b"t"), F.col("transaction_key")).alias("value")))
        .where(F.col("value").isNotNull())
    )
    hubs = held.groupBy("value").agg(F.min("referral_id").alias("hub"), F.count(F.lit(1)).alias("_holders"))
    edges = (
        held.join(hubs.where(F.col("_holders") >= 2), "value")
        .where(F.col("referral_id") != F.col("hub"))
        .select(F.col("referral_id").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    comps = connected_components(edges).withColumnRenamed("node", "referral_id")
    members = comps.join(refs.select("referral_id", "referrer_id"), "referral_id")
    clusters = members.groupBy("component").agg(
        F.min(unpack_text(F.col("referral_id"))).alias("cluster_id"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.count_distinct("referrer_id").alias("cluster_referrers"),
    )
    return comps.join(clusters, "component").select(
        unpack_text(F.col("referral_id")).alias("referral_id"), "cluster_id", "cluster_size", F.col("cluster_referrers").cast("bigint")
    )


def member_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each member drives the network: everyone passes on influence to those who referred them.

    All members start alike and pass on ``PASSED_ON`` of what they have, shared
    by number of referrals; members whom nobody referred pass it to all alike.
    That last part is the same for everyone, so it only scales the result and
    is left out until all values are divided by their sum.

    Influence goes through one node per phone number, never along every pair
    of a number's owners and those who referred it.  What members would
    pass to themselves that way is taken off again.
    """
    data = ReferralData(spark, data_dir)
    # Packed ids take half the room in every round.
    members = data.clean["user_logs"].where("user_id is not null").withColumns({c: pack_text(F.col(c)) for c in ("user_id", "phone_number")})
    nodes = members.select(F.col("user_id").alias("node")).distinct()
    owners = members.where("phone_number is not null").select(F.col("user_id").alias("node"), F.col("phone_number").alias("phone")).distinct()
    referrals = data.clean["user_referrals"].select(pack_text(F.col("referrer_id")).alias("node"), pack_text(F.col("referee_phone")).alias("phone"))
    referrals = referrals.where("node is not null and phone is not null")
    referrals = referrals.groupBy("node", "phone").agg(F.count("*").alias("n")).join(nodes, "node", "left_semi")
    referrals = materialize(spark, referrals.join(owners.select("phone").distinct(), "phone", "left_semi"), "referred_phones")

    own = referrals.select("node", "phone", F.col("n").alias("_own"))
    received = owners.join(referrals.groupBy("phone").agg(F.sum("n").alias("_all")), "phone").join(own, ["node", "phone"], "left")
    own_calls = F.coalesce("_own", F.lit(0))
    weights = received.groupBy("node").agg(F.sum(F.col("_all") - own_calls).alias("_received"), F.sum(own_calls).alias("_to_self"))
    weights = materialize(spark, weights.where("_received > 0"), "received_referrals")
    phones = materialize(spark, owners.join(weights, "node").select("node", "phone", "_received"), "referred_owners")
    to_self = weights.where("_to_self > 0").select("node", (-F.col("_to_self") / F.col("_received")).alias("_share"))

    def pass_on(passed: DataFrame) -> DataFrame:
        per_phone = passed.join(phones, "node").groupBy("phone").agg(F.sum(F.col("value") / F.col("_received")).alias("value"))
        given = referrals.join(per_phone, "phone").select("node", (F.col("n") * F.col("value")).alias("value"))
        returned = passed.join(to_self, "node").select("node", (F.col("value") * F.col("_share")).alias("value"))
        return given.unionByName(returned).groupBy("node").agg((PASSED_ON * F.sum("value")).alias("value"))

    scores = materialize(spark, accumulated(nodes.withColumn("value", F.lit(1.0)), pass_on, _TOLERANCE), "influence")
    total = scores.agg(F.sum("value")).first()[0] or 1.0
    return scores.select(unpack_text(F.col("node")).alias("user_id"), (F.col("value") / total).alias("influence"))


def circles(edges: DataFrame) -> DataFrame:
    """Members on circles of referrals, ``edges`` being (src, dst), with each circle's size and number of edges inside it."""
    found = materialize(edges.sparkSession, directed_circles(edges), "circles")
    sizes = found.groupBy("component").agg(F.count("*").alias("circle_size"))
    ends = {end: found.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")) for end in ("src", "dst")}
    inner = edges.select("src", "dst").where("src <> dst").distinct().join(ends["src"], "src").join(ends["dst"], "dst").where("_src = _dst")
    inner = inner.groupBy(F.col("_src").alias("component")).agg(F.count("*").alias("inner_edges"))
    return found.join(sizes, "component").join(inner, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("circle_id"), "circle_size", "inner_edges"
    )


def referral_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who referred each other in a circle, directly or through others."""
    return circles(member_edges(ReferralData(spark, data_dir)))
