"""Hotspots, unusual days, column links and influence against plain Python."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from refwatch.plans import audit
from refwatch.plans.anomalies import HOTSPOT_ATTRIBUTES, invalid_referral_hotspots, unusual_club_days
from refwatch.plans.context import ReferralData
from refwatch.plans.networks import member_influence
from tests.conftest import data_dir


def test_hotspots_equal_the_filtered_cube(spark):
    report = ReferralData(spark, data_dir("odd")).report(ordered=False).collect()
    covered, invalid = Counter(), Counter()
    for row in report:
        for combination in product(*[(None, row[a]) for a in HOTSPOT_ATTRIBUTES]):
            covered[combination] += 1
            invalid[combination] += not row["is_business_logic_valid"]
    total = invalid[(None,) * len(HOTSPOT_ATTRIBUTES)]
    expected = {(*c, covered[c], n, n / covered[c]) for c, n in invalid.items() if n and 100 * n >= total}
    rows = [tuple(r) for r in invalid_referral_hotspots(spark, data_dir("odd")).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_unusual_days(spark):
    where = data_dir("sf0.01")
    clubs = {r["user_id"]: r["homeclub"] for r in audit.member_latest_snapshot(spark, where).collect()}
    referrer = {r["referral_id"]: r["referrer_id"] for r in audit.clean_user_referrals(spark, where).collect()}
    days = Counter()
    for r in audit.localize_referrals(spark, where).collect():
        club = clubs.get(referrer[r["referral_id"]])
        if club is not None and r["referral_at_local"]:
            days[club, r["referral_at_local"].date()] += 1
    peers = defaultdict(list)
    for (club, day), n in days.items():
        peers[club, day.weekday()].append(n)
    expected = []
    for (club, day), n in days.items():
        own = peers[club, day.weekday()]
        usual = statistics.median(own)
        deviation = statistics.median(abs(x - usual) for x in own)
        expected.append((club, day, n, usual, deviation, abs(n - usual) > 4 * max(deviation, 1)))
    assert sorted(map(tuple, unusual_club_days(spark, where).collect())) == sorted(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_influence_solves_the_equations(spark, folder):
    data = ReferralData(spark, data_dir(folder)).clean
    phones = defaultdict(set)
    for r in data["user_logs"].collect():
        phones[r["user_id"]].add(r["phone_number"])
    place = {m: i for i, m in enumerate(sorted(phones))}
    owners = defaultdict(set)
    for member, own in phones.items():
        for phone in own - {None}:
            owners[phone].add(member)
    n = len(place)
    weights = np.zeros((n, n))
    for r in data["user_referrals"].collect():
        if r["referrer_id"] in place and r["referee_phone"]:
            for member in owners[r["referee_phone"]] - {r["referrer_id"]}:
                weights[place[r["referrer_id"]], place[member]] += 1
    received = weights.sum(axis=0)
    share = np.where(received > 0, weights / np.where(received > 0, received, 1), 1 / n)
    solution = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    found = {r["user_id"]: r["influence"] for r in member_influence(spark, data_dir(folder)).collect()}
    assert found.keys() == place.keys() and math.isclose(sum(found.values()), 1)
    for member, i in place.items():
        assert math.isclose(found[member], solution[i], rel_tol=5e-5)
