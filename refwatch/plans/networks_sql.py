"""DuckDB statements of what the referral-network jobs return.

Components and shortest paths are spelled out as recursive reachability,
which is quadratic in a component's size: fine for checking the Spark jobs
on small tables, not a way to run them at scale.
"""

from __future__ import annotations

from refwatch.plans.analytics_sql import _LINKS
from refwatch.plans.audit_sql import _BASE, _CLEAN

_MEMBER_EDGES = f"""c_refs AS ({_CLEAN['user_referrals']}),
c_members AS ({_CLEAN['user_logs']}),
nodes AS (SELECT DISTINCT user_id FROM c_members WHERE user_id IS NOT NULL),
edges AS (SELECT DISTINCT r.referrer_id AS src, m.user_id AS dst FROM c_refs r
    JOIN c_members m ON r.referee_phone = m.phone_number
    WHERE r.referrer_id IN (SELECT user_id FROM nodes) AND m.user_id IS NOT NULL AND r.referrer_id <> m.user_id)"""

# Undirected closure of an edge list (a, b): every node with every node it reaches.
_REACH = """und AS (SELECT a, b FROM links2 UNION SELECT b, a FROM links2),
reach(node, other) AS (SELECT a, a FROM und UNION SELECT r.node, u.b FROM reach r JOIN und u ON r.other = u.a)"""

REFERRAL_NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {_MEMBER_EDGES},
links2 AS (SELECT src AS a, dst AS b FROM edges),
{_REACH},
comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node),
sizes AS (SELECT component_id, count(*) AS component_size FROM comp GROUP BY component_id),
pairs AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM edges),
edge_counts AS (SELECT c.component_id, count(*) AS edges FROM pairs p JOIN comp c ON p.u = c.node
    GROUP BY c.component_id)
SELECT c.node AS user_id, c.component_id, s.component_size, e.edges
FROM comp c JOIN sizes s ON c.component_id = s.component_id JOIN edge_counts e ON c.component_id = e.component_id"""

SHARED_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {_BASE},
links AS ({_LINKS}),
attrs AS (SELECT r.referral_id, r.referrer_id, r.referee_id, r.referee_phone, l.transaction_key
    FROM c_refs r JOIN links l ON r.referral_id = l.referral_id),
links2 AS (SELECT 'r' || referral_id AS a, 'i' || referee_id AS b FROM attrs WHERE referee_id IS NOT NULL
    UNION SELECT 'r' || referral_id, 'p' || referee_phone FROM attrs WHERE referee_phone IS NOT NULL
    UNION SELECT 'r' || referral_id, 't' || transaction_key FROM attrs WHERE transaction_key IS NOT NULL),
{_REACH},
comp AS (SELECT substr(node, 2) AS referral_id, min(substr(other, 2)) FILTER (WHERE other LIKE 'r%') AS cluster_id
    FROM reach WHERE node LIKE 'r%' GROUP BY node),
clusters AS (SELECT c.cluster_id, count(*) AS cluster_size, count(DISTINCT a.referrer_id) AS cluster_referrers
    FROM comp c JOIN attrs a ON c.referral_id = a.referral_id GROUP BY c.cluster_id)
SELECT c.referral_id, c.cluster_id, k.cluster_size, k.cluster_referrers
FROM comp c JOIN clusters k ON c.cluster_id = k.cluster_id WHERE k.cluster_size >= 2"""

REFERRAL_CHAIN_DEPTH_SQL = f"""WITH RECURSIVE {_MEMBER_EDGES},
targets AS (SELECT DISTINCT dst AS node FROM edges),
roots AS (SELECT DISTINCT src AS node FROM edges WHERE src NOT IN (SELECT node FROM targets)),
bfs(node, root, depth) AS (SELECT node, node, 0 FROM roots
    UNION SELECT e.dst, b.root, b.depth + 1 FROM bfs b JOIN edges e ON b.node = e.src
    WHERE b.depth < (SELECT count(*) FROM targets)),
best AS (SELECT node, min(depth) AS generation FROM bfs GROUP BY node),
nearest AS (SELECT b.node, b.generation, min(f.root) AS root_id FROM best b
    JOIN bfs f ON f.node = b.node AND f.depth = b.generation GROUP BY b.node, b.generation)
SELECT t.node AS user_id, n.generation::BIGINT AS generation, n.root_id
FROM targets t LEFT JOIN nearest n ON t.node = n.node"""
