"""Matches of reward grants with bookings, and the corrections drawn from them, against plain Python loops."""

from __future__ import annotations

import datetime as dt

import pytest

from refwatch.plans.context import ReferralData
from refwatch.plans.ledger import reward_booking_matches, reward_bookings, reward_corrections, reward_grants
from refwatch.sources.tables import read_table
from tests.conftest import data_dir

NEVER = dt.datetime.max


def expected_matches(grants: list, bookings: list) -> dict[str, int]:
    """The booking of each grant, found one grant at a time."""
    paid, used = {}, set()
    for grant in grants:
        own = [b for b in bookings if (b["user_id"], b["referral_id"]) == (grant["user_id"], grant["referral_id"])]
        if own:
            paid[grant["referral_id"]] = min(own, key=lambda b: (b["applied_at"] or NEVER, b["booking_id"]))["booking_id"]
    free = {}
    for b in sorted((b for b in bookings if b["referral_id"] is None and b["applied_at"]), key=lambda b: (b["applied_at"], b["booking_id"])):
        free.setdefault(b["user_id"], []).append(b)
    for grant in sorted((g for g in grants if g["granted_at"] and g["referral_id"] not in paid), key=lambda g: (g["granted_at"], g["referral_id"])):
        latest = grant["granted_at"] + dt.timedelta(days=60)
        for b in free.get(grant["user_id"], []):
            if b["booking_id"] not in used and grant["granted_at"] <= b["applied_at"] <= latest:
                used.add(b["booking_id"])
                paid[grant["referral_id"]] = b["booking_id"]
                break
    return paid


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_and_corrections(spark, folder):
    where = data_dir(folder)
    grants = reward_grants(ReferralData(spark, where)).collect()
    bookings = reward_bookings(read_table(spark, where, "membership_extensions")).collect()
    paid = expected_matches(grants, bookings)
    rows = reward_booking_matches(spark, where).collect()
    by_outcome = {o: [r for r in rows if r["outcome"] == o] for o in ("booked", "not booked", "not granted")}
    assert {r["referral_id"]: r["booking_id"] for r in by_outcome["booked"]} == paid and paid
    assert sorted(r["referral_id"] for r in by_outcome["not booked"]) == sorted(g["referral_id"] for g in grants if g["referral_id"] not in paid)
    assert sorted(r["booking_id"] for r in by_outcome["not granted"]) == sorted({b["booking_id"] for b in bookings} - set(paid.values()))

    judged = {r["referral_id"]: r for r in ReferralData(spark, where).evaluated().select("referral_id", "condition_a", "invalid_reason").collect()}
    expected = []
    for r in rows:
        verdict = judged[r["referral_id"]] if r["referral_id"] else None
        due = r["granted_days"] if verdict and verdict["condition_a"] else 0.0
        booked = r["applied_days"] or 0.0
        if abs(due - booked) >= 0.001:
            reason = verdict["invalid_reason"] if verdict else ""
            expected.append((r["user_id"], r["referral_id"], r["booking_id"], due, booked, due - booked, reason))
    assert sorted(map(tuple, reward_corrections(spark, where).collect()), key=repr) == sorted(expected, key=repr)
