"""The reproducible sample of invalid referrals: a seeded subset with the reasons of the full job."""

from __future__ import annotations

from refwatch.plans import analytics, audit
from tests.conftest import data_dir


def test_sample_is_reproducible_subset_with_reasons(spark):
    where = data_dir("sf0.01")
    reasons = {
        r.referral_id: r.invalid_reason
        for r in audit.invalid_referral_reasons(spark, where).collect()
        if not r.is_business_logic_valid
    }
    first = sorted(tuple(r) for r in analytics.sample_invalid_referrals(spark, where).collect())
    again = sorted(tuple(r) for r in analytics.sample_invalid_referrals(spark, where).collect())
    assert first == again
    assert all(reasons[rid] == reason for rid, reason in first)
    whole = analytics.sample_invalid_referrals(spark, where, fraction=1.0).collect()
    assert sorted(r.referral_id for r in whole) == sorted(reasons)
    assert analytics.sample_invalid_referrals(spark, where, fraction=0.0).count() == 0
    half = {r.referral_id for r in analytics.sample_invalid_referrals(spark, where, fraction=0.5).collect()}
    other = {r.referral_id for r in analytics.sample_invalid_referrals(spark, where, fraction=0.5, seed=5).collect()}
    assert half != other
    assert 0.4 * len(reasons) < len(half) < 0.6 * len(reasons)
