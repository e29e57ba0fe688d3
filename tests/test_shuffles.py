"""What the larger jobs send between executors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from refwatch.operators.enrich import flatten_referrals
from refwatch.operators.report import in_row_order, pack_rows, unpack_rows
from refwatch.plans import changes, exports, incremental, networks
from refwatch.plans.context import ReferralData
from tests.conftest import data_dir


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> list[str]:
    """The shuffles of a plan with the columns that they send."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [part for part in plan.split("\n\n") if ") Exchange\n" in part]


def test_leads_are_found_without_sending_whole_referrals(spark, no_broadcasts):
    """Whole rows are sent for the log, transactions, members, statuses and rewards only."""
    report = ReferralData(spark, data_dir("sf0.001")).report(ordered=False)
    assert sum("referee_name" in part for part in _exchanges(report)) == 5


def test_each_referral_finds_the_category_of_its_own_lead(spark):
    """Also where referrals share an id or have none."""
    clean = dict(ReferralData(spark, data_dir("sf0.001")).clean)
    leads = spark.createDataFrame([(1, "l1", "Online"), (2, "l2", "Offline")], "id bigint, lead_id string, source_category string")
    pairs = spark.createDataFrame(
        [("r1", "l1"), ("r1", "l2"), ("r1", "l1"), ("r2", "l3"), ("r3", None), (None, "l2")], "referral_id string, referee_id string"
    )
    for table, rows in {"lead_logs": leads, "user_referrals": pairs}.items():
        types = {f.name: f.dataType for f in clean[table].schema.fields}
        clean[table] = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in types.items()])
    found = flatten_referrals(clean).select("referral_id", "referee_id", "lead_source_category").collect()
    want = [("r1", "l1", "Online")] * 2 + [("r1", "l2", "Offline"), ("r2", "l3", None), ("r3", None, None), (None, "l2", "Offline")]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_sorted_report_rows_are_packed_and_come_back_unchanged(spark):
    texts = ["84e057e6a0c7a938acf6bec4734c2a59", "84E057E6A0C7A938ACF6BEC4734C2A59", "0" * 32, "84e0", "", "nan", None]
    times = ["2024-06-23 21:20:31", "0001-01-01 00:00:00", "+10000-01-01 00:00:00", "2024-06-23", "", "0", None]
    rows = [(i, text, time, texts[0]) for i, (text, time) in enumerate(zip(texts, times, strict=True))]
    report = spark.createDataFrame(rows[::-1], "referral_details_id bigint, referral_id string, updated_at string, referee_id string")
    assert [tuple(r) for r in in_row_order(report).collect()] == rows
    assert unpack_rows(pack_rows(report)).schema.simpleString() == report.schema.simpleString()
    assert all("_hashes" in part for part in _exchanges(in_row_order(report)))


def test_csv_export_stores_the_report_once(spark, tmp_path):
    exports.referral_report_csv_export(spark, data_dir("sf0.001"), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["csv"]


def test_fingerprints_share_the_shuffle_by_referral(spark, no_broadcasts):
    plan = _plan(incremental.input_fingerprints(ReferralData(spark, data_dir("sf0.001"))))
    assert plan.count("Exchange hashpartitioning") == 13


def test_compared_reports_are_packed(spark, no_broadcasts):
    report = spark.createDataFrame([("0a1b", "0c2d", True)], "referral_id string, referee_name string, is_business_logic_valid boolean")
    later = spark.createDataFrame([("0a1b", "0c2e", True)], report.schema)
    found = changes.report_changes(report, later)
    assert "unhex(referee_name" in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("0a1b", "changed", True, True, "referee_name")]


def test_influence_passes_between_packed_ids(spark, monkeypatch):
    kinds = []

    def accumulated(start, step, tolerance):
        kinds.extend(f.schema["node"].dataType for f in (start, step(start)))
        return start

    monkeypatch.setattr(networks, "accumulated", accumulated)
    networks.member_influence(spark, data_dir("sf0.001"))
    assert kinds == [BinaryType(), BinaryType()]
