"""Profiles, documentation, quarantine and ledger jobs on small built tables with known answers."""

from __future__ import annotations

import pytest
from refwatch.plans import analytics, catalog, exports, ledger
from tests.scenarios import VARIATIONS, build_tables, referral_of, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = build_tables()
    # Made-up bad values: a bare clock time, an unreadable flag and a lead row stored twice.
    logs = tables["user_referral_logs"]
    logs.append((len(logs) + 1, "f" * 32, None, "12:30", "maybe"))
    tables["lead_logs"] *= 2
    return write_tables(spark, str(tmp_path_factory.mktemp("reports")), tables)


def _by(df, *key):
    rows = df.collect()
    out = {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_data_dictionary_shows_first_values(spark, folder):
    rows = catalog.data_dictionary(spark, folder).collect()
    assert [r.column_position for r in rows] == list(range(1, 23))
    example = {r.column_name: r.example_value for r in rows}
    assert example["referral_details_id"] == "1" and example["referral_id"] == referral_of("base")
    assert example["is_business_logic_valid"] == "True"
    assert all(r.description and r.notes for r in rows)


def test_report_constraints(spark, folder):
    got = {r.constraint_name: r.violations for r in catalog.report_contract_violations(spark, folder).collect()}
    assert len(got) == 16
    # Ids of the built tables hold an underscore, and one referral has an unknown status.
    assert got["referral_id_shape"] == len(VARIATIONS)
    assert got["status_allowed"] == 1
    assert got["id_unique"] == got["source_allowed"] == got["homeclub_upper"] == got["txn_type_allowed"] == 0


def test_table_overview(spark, folder):
    got = _by(catalog.source_table_overview(spark, folder), "table_name")
    assert (got["lead_logs"].row_count, got["lead_logs"].column_count, got["lead_logs"].distinct_keys) == (2, 7, 1)
    assert got["user_referrals"].distinct_keys == len(VARIATIONS)


def test_csv_export_reads_back_as_the_report(spark, folder):
    got = exports.referral_report_csv_export(spark, folder)
    assert got.count() == len(VARIATIONS) and len(got.columns) == 22


def test_lag_quantiles_and_referees(spark, folder):
    lags = analytics.transaction_lag_quantiles(spark, folder).collect()
    exact = {r.referral_source_category: r for r in analytics.transaction_lag_stats(spark, folder).collect()}
    assert {r.referral_source_category for r in lags} == exact.keys()
    assert all(r.p50_hours == 24.0 and r.p50_hours <= r.p90_hours <= r.p99_hours for r in lags)
    clubs = _by(analytics.approx_distinct_referees_by_club(spark, folder), "homeclub", "month")
    assert sum(r.referrals for r in clubs.values()) == len(VARIATIONS)
    assert all(r.distinct_referee_phones == r.referrals for r in clubs.values())


def test_reward_ledger(spark, tmp_path):
    # Made-up bookings.  "base" is booked twice, "rejoin" under another member, "refunded" taken back.
    def booking(i, member, referral, days="10 days", reason=" referral REWARD", reversed_="False"):
        user = referral_of(member).replace("ref_", "usr_")
        return (i, user, referral and referral_of(referral), days, reason, "2024-05-12T00:00:00Z", reversed_)

    rows = [
        booking(1, "base", "base"),
        booking(2, "base", "base", "4"),
        booking(3, "expired", "rejoin"),
        booking(4, "refunded", "refunded", reversed_="True"),
        booking(5, "not_granted", None, "soon"),
        booking(6, "deleted", "deleted", reason="Goodwill"),
    ]
    write_tables(spark, str(tmp_path), build_tables() | {"membership_extensions": rows})
    got = _by(ledger.referral_reward_ledger(spark, str(tmp_path)), "user_id")

    def entry(name):
        return tuple(got[referral_of(name).replace("ref_", "usr_")])[1:]

    assert entry("base") == (1, 10.0, 2, 14.0, -4.0, 0, 0)
    assert entry("rejoin") == entry("refunded") == entry("deleted") == (1, 10.0, 0, 0.0, 10.0, 1, 0)
    assert entry("expired") == (1, 10.0, 1, 10.0, 0.0, 1, 1)
    assert entry("not_granted") == (0, 0.0, 1, 0.0, 0.0, 0, 1)
