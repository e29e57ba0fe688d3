"""Order-dependent and graph jobs against DuckDB windows and recursive reachability."""

from __future__ import annotations

import pytest

from refwatch.plans import analytics, analytics_sql, networks, networks_sql
from tests.compare import diff, duckdb_rows
from tests.conftest import data_dir

CASES = {
    "referrer_burst_windows": (analytics.referrer_burst_windows, analytics_sql.REFERRER_BURST_WINDOWS_SQL),
    "late_arriving_logs": (analytics.late_arriving_logs, analytics_sql.LATE_ARRIVING_LOGS_SQL),
    "referral_network_components": (networks.referral_network_components, networks_sql.REFERRAL_NETWORK_COMPONENTS_SQL),
    "shared_identity_clusters": (networks.shared_identity_clusters, networks_sql.SHARED_IDENTITY_CLUSTERS_SQL),
    "referral_chain_depth": (networks.referral_chain_depth, networks_sql.REFERRAL_CHAIN_DEPTH_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    query, sql = CASES[name]
    where = data_dir(folder)
    result = query(spark, where)
    cols, expected = duckdb_rows(where, sql)
    assert result.columns == cols
    problems = diff([tuple(r) for r in result.collect()], expected)
    assert not problems, "\n".join(problems)
