"""States, sessions and matches along timelines against plain Python loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from refwatch.operators.compare import table_changes
from refwatch.operators.matching import match_in_order
from refwatch.operators.timelines import latest_before
from refwatch.plans.context import ReferralData
from refwatch.plans.timelines import lead_state_at_referral, referral_log_sessions
from tests.conftest import data_dir

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def test_table_changes_names_columns(spark):
    schema = "id long, a string, b double, n long"
    before = spark.createDataFrame([(1, "x", 1.0, 1), (2, None, 2.0, 2), (3, "z", None, 3)], schema)
    after = spark.createDataFrame([(2, "y", 2.5, 7), (3, "z", None, 8), (4, "w", 1.0, 9)], schema)
    found = sorted(map(tuple, table_changes(before, after, "id", ignored=["n"], kept=["a"]).collect()))
    assert found == [(1, "removed", "x", None, ""), (2, "changed", None, "y", "a,b"), (4, "added", None, "w", "")]
    assert table_changes(before, before, "id").collect() == []


def test_latest_state_over_many_ranges(spark):
    draw = random.Random(5)
    keys = ["hot"] * 6 + ["cold", "rare", None]
    states = [(draw.choice(keys), hours(draw.randrange(300)) if draw.random() < 0.9 else None, i, draw.choice(["a", None])) for i in range(300)]
    rows = [(draw.choice(keys), hours(draw.randrange(300)) if draw.random() < 0.9 else None, i) for i in range(200)]
    found = latest_before(
        spark.createDataFrame(rows, "k string, at timestamp, row long"),
        spark.createDataFrame([*states, states[0]], "k string, at timestamp, id long, state string"),
        "k", "at", "id", ["id", "state"], range_seconds=7200,
    )
    found = {r["row"]: (r["id"], r["state"]) for r in found.collect()}
    for key, at, row in rows:
        past = [(t, i, s) for k, t, i, s in states if key and at and k == key and t and t <= at]
        assert found[row] == (max(past)[1:] if past else (None, None))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_lead_states_of_the_tables(spark, folder):
    data = ReferralData(spark, data_dir(folder)).clean
    leads = {}
    for r in data["lead_logs"].collect():
        leads.setdefault(r["lead_id"], []).append(r)
    expected = []
    for r in data["user_referrals"].collect():
        own = leads.get(r["referee_id"], []) if r["referee_id"] else []
        past = [s for s in own if s["created_at"] and r["referral_at"] and s["created_at"] <= r["referral_at"]]
        last = max(past, key=lambda s: (s["created_at"], s["id"]), default=None)
        names = ("id", "created_at", "current_status", "source_category", "preferred_location")
        state = [last[name] for name in names] if last else [None] * 5
        expected.append((r["referral_id"], r["referral_at"], r["referee_id"], bool(own), *state))
    found = [tuple(r) for r in lead_state_at_referral(spark, data_dir(folder)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sessions_of_the_tables(spark, folder):
    events = {}
    for r in ReferralData(spark, data_dir(folder)).clean["user_referral_logs"].collect():
        if r["user_referral_id"] and r["created_at"]:
            events.setdefault(r["user_referral_id"], []).append((r["created_at"], r["is_reward_granted"] is True))
    expected = []
    for key, own in events.items():
        runs = []
        for at, granted in sorted(own):
            if not runs or at - runs[-1][-1][0] > dt.timedelta(hours=12):
                runs.append([])
            runs[-1].append((at, granted))
        expected += [(key, n, run[0][0], run[-1][0], len(run), sum(g for _, g in run)) for n, run in enumerate(runs, 1)]
    assert sorted(map(tuple, referral_log_sessions(spark, data_dir(folder)).collect())) == sorted(expected)


@pytest.mark.parametrize("part", [3, 4096])
def test_matches_equal_serving_one_by_one(spark, part):
    draw = random.Random(part)
    keys = ["hot"] * 5 + ["a", "b", "c", None]
    requests = [(draw.choice(keys), hours(draw.randrange(500)) if draw.random() < 0.95 else None, f"r{i:03d}") for i in range(220)]
    offers = [(draw.choice(keys), hours(draw.randrange(500)) if draw.random() < 0.95 else None, i) for i in range(200)]
    unused, expected = sorted((t, i, k) for k, t, i in offers if k and t), set()
    for at, request, key in sorted((t, r, k) for k, t, r in requests if k and t):
        fitting = [o for o in unused if o[2] == key and at <= o[0] <= at + dt.timedelta(hours=20)]
        if fitting:
            unused.remove(fitting[0])
            expected.add((request, fitting[0][1]))
    found = match_in_order(
        spark.createDataFrame(requests, "k string, at timestamp, request string").repartition(5),
        spark.createDataFrame(offers, "k string, at timestamp, offer long"),
        "k", "at", 20 * 3600, part,
    )
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 50
