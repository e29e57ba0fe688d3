"""Clusters of referrals whose ids are partly hexadecimal and partly other text."""

from __future__ import annotations

from refwatch.plans import networks
from tests.scenarios import build_tables, write_tables


def test_clusters_are_searched_on_packed_ids_and_named_by_the_least_text(spark, tmp_path, monkeypatch):
    tables = build_tables()
    base = tables["user_referrals"][0]
    # Made-up referrals: the first three are linked by a phone and a referee, the last one stands alone.
    shared = [("zz", "l1", "p1", "r1"), ("ab", "l2", "p1", "r2"), ("cd", "l2", "p2", "r2"), ("ef", "l3", "p3", "r1")]
    tables["user_referrals"] = [
        (rid, base[1], referee, None, phone, None, base[6], referrer, None, *base[9:]) for rid, referee, phone, referrer in shared
    ]
    kinds, search = [], networks.connected_components
    monkeypatch.setattr(networks, "connected_components", lambda edges: kinds.extend(t for _, t in edges.dtypes) or search(edges))
    found = networks.shared_identity_clusters(spark, write_tables(spark, str(tmp_path), tables)).collect()
    assert sorted(tuple(r) for r in found) == [("ab", "ab", 3, 2), ("cd", "ab", 3, 2), ("zz", "ab", 3, 2)]
    assert kinds == ["binary", "binary"]
