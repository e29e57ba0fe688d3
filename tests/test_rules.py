"""Verdicts, reasons and flags on hand-built referrals that each vary one thing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from refwatch.plans import audit, audit_sql
from tests.compare import diff, duckdb_rows
from tests.scenarios import VARIATIONS, build_tables, referral_of, write_tables


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="scenarios-"))


def test_documented_verdicts_and_reasons(spark, folder):
    rows = {r.referral_id: r for r in audit.invalid_referral_reasons(spark, folder).collect()}
    for name, (_, valid, reason, _) in VARIATIONS.items():
        row = rows[referral_of(name)]
        assert (row.is_business_logic_valid, row.invalid_reason) == (valid, reason), name


def test_literal_verdicts(spark, folder):
    report = {r.referral_id: r.is_business_logic_valid for r in audit.referral_audit_literal(spark, folder).collect()}
    for name, (*_, literal) in VARIATIONS.items():
        assert report[referral_of(name)] == literal, name


def test_pending_unrewarded_still_raises_paid_without_reward(spark, folder):
    flags = {r.referral_id: r for r in audit.fraud_signal_flags(spark, folder).collect()}
    assert flags[referral_of("pending_unrewarded")].paid_without_reward
    assert flags[referral_of("txn_before_other_zone")].transaction_before_referral
    assert not flags[referral_of("txn_same_instant")].transaction_before_referral


def test_report_shape(spark, folder):
    report = audit.referral_audit(spark, folder).collect()
    assert [r.referral_details_id for r in report] == list(range(1, len(VARIATIONS) + 1))
    base = report[0]
    assert base.referral_at == "2024-05-10 10:00:00"
    assert base.transaction_at == "2024-05-11 10:00:00"
    assert base.num_reward_days == 10
    assert base.referral_status == "Berhasil"
    no_referrer = next(r for r in report if r.referral_id == referral_of("no_referrer"))
    assert (no_referrer.referrer_id, no_referrer.referral_at, no_referrer.updated_at) == ("", "", "")


@pytest.mark.parametrize(
    "name",
    ["invalid_referral_reasons", "successful_referral_checks", "flatten_referrals", "referral_audit_literal"],
)
def test_scenarios_match_sql(spark, folder, name):
    query = getattr(audit, name)
    sql = getattr(audit_sql, name.upper() + "_SQL")
    cols, expected = duckdb_rows(folder, sql)
    assert not diff([tuple(r) for r in query(spark, folder).collect()], expected)


def test_duplicate_lookup_key_fails_the_join(spark):
    tables = build_tables()
    tables["paid_transactions"].append(tables["paid_transactions"][0])
    folder = write_tables(spark, tempfile.mkdtemp(prefix="dup-txn-"), tables)
    with pytest.raises(Exception, match="stored more than once"):
        audit.flatten_referrals(spark, folder).collect()
    with pytest.raises(Exception, match="one row per referral"):
        audit.check_report_grain(spark, folder).collect()


def test_unused_duplicate_key_is_harmless(spark):
    tables = build_tables()
    tables["referral_rewards"].append((7, "5 days", "2024-02-20T06:30:00Z", 1))
    tables["referral_rewards"].append((7, "6 days", "2024-02-20T06:30:00Z", 1))
    folder = write_tables(spark, tempfile.mkdtemp(prefix="dup-unused-"), tables)
    grain = audit.check_report_grain(spark, folder).first()
    assert grain.grain_ok and grain.joined_rows == len(VARIATIONS)


def test_missing_table_is_an_error(spark):
    tables = build_tables()
    del tables["lead_logs"]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="missing-"), tables)
    with pytest.raises((AnalysisException, PySparkException), match="lead_logs"):
        audit.referral_audit(spark, folder)
