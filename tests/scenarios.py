"""Small referral tables built by the tests: one base case and one referral per variation.

All ids, names and phones below are made up for the tests.  The base
referral is successful with a 10-day reward, referred at
2024-05-10T03:00:00Z by an active Jakarta member, with a paid, new
transaction a day later and one granted log row.
"""

from __future__ import annotations

import os

from refwatch.sources.schemas import TABLE_SCHEMAS

BASE_AT = "2024-05-10T03:00:00Z"
NEXT_DAY = "2024-05-11T03:00:00.000Z"

# name -> (changes, documented valid, documented reason, literal valid)
VARIATIONS = {
    "base": ({}, True, "", True),
    "no_reward": ({"reward": None}, False, "no reward value", False),
    "no_txn_anywhere": ({"txn": None, "log_txn": None}, False, "no transaction id; txn_status=; txn_type=", False),
    "txn_only_in_log": ({"txn": None, "log_txn": "own"}, True, "", False),
    "refunded": ({"txn_status": "REFUNDED"}, False, "txn_status=Refunded", False),
    "rejoin": ({"txn_type": "REJOIN"}, False, "txn_type=Rejoin", False),
    "txn_same_instant": ({"txn_at": "2024-05-10T03:00:00.000Z"}, False, "transaction before referral", False),
    "txn_one_ms_after": ({"txn_at": "2024-05-10T03:00:00.001Z"}, True, "", True),
    "txn_before_other_zone": (
        {"txn_at": "2024-05-10T02:30:00.000Z", "txn_zone": "Asia/Makassar"},
        False,
        "transaction before referral",
        False,
    ),
    "month_differs_locally": (
        {"at": "2024-05-31T16:00:00Z", "txn_at": "2024-05-31T16:30:00.000Z", "txn_zone": "Asia/Makassar"},
        False,
        "multiple conditions",
        False,
    ),
    "same_month_locally": ({"at": "2024-05-31T17:30:00Z", "txn_at": "2024-06-01T03:00:00.000Z"}, True, "", True),
    "expired": ({"expiry": "2024-05-10"}, False, "multiple conditions", False),
    "no_expiry": ({"expiry": None}, True, "", True),
    "deleted": ({"deleted": "True"}, False, "multiple conditions", False),
    "no_referrer": ({"referrer": None}, False, "multiple conditions", False),
    "unknown_referrer": ({"referrer": "ghost"}, False, "multiple conditions", False),
    "bad_zone": ({"member_zone": "Mars/Base"}, False, "multiple conditions", False),
    "not_granted": ({"granted": "False"}, False, "reward not granted", False),
    "no_log": ({"log": False}, False, "reward not granted", True),
    "pending_unrewarded": ({"status": 1, "reward": None}, True, "", True),
    "failed_rewarded": ({"status": 3}, False, "reward on pending/failed referral", False),
    "unknown_status": ({"status": 9}, False, "unknown status: ", False),
}


def _hex(name: str, kind: str) -> str:
    return (kind + "_" + name).ljust(32, "0")[:32]


def build_tables() -> dict[str, list[tuple]]:
    """Rows of the seven tables, in declared column order."""
    refs, logs, members, txns = [], [], [], []
    log_id = member_id = 0
    for name, (ch, *_rest) in VARIATIONS.items():
        rid = _hex(name, "ref")
        member = _hex(name, "usr")
        txn = _hex(name, "txn")
        referrer = ch.get("referrer", member)
        if referrer == "ghost":
            referrer = _hex(name, "ghost")
        own_txn = ch.get("txn", txn)
        refs.append(
            (rid, ch.get("at", BASE_AT), _hex(name, "lead"), _hex(name, "nm"), _hex(name, "ph"), ch.get("reward", 1),
             "Draft Transaction", referrer, own_txn, "2024-05-12T00:00:00Z", ch.get("status", 2))
        )
        if ch.get("log", True):
            log_id += 1
            log_txn = ch.get("log_txn")
            logs.append((log_id, rid, txn if log_txn == "own" else None, "2024-05-11T04:00:00Z", ch.get("granted", "True")))
        member_id += 1
        members.append(
            (member_id, member, _hex(name, "mn"), _hex(name, "mp"), "CLUB A", ch.get("member_zone", "Asia/Jakarta"),
             ch.get("expiry", "2025-01-01"), ch.get("deleted", "False"))
        )
        txns.append((txn, ch.get("txn_status", "PAID"), ch.get("txn_at", NEXT_DAY), "CLUB A", ch.get("txn_zone", "Asia/Jakarta"), ch.get("txn_type", "NEW")))
    return {
        "user_referrals": refs,
        "user_referral_logs": logs,
        "user_logs": members,
        "lead_logs": [(1, _hex("base", "lead"), "online", "CLUB A", "New", "2024-05-01T00:00:00Z", "Asia/Jakarta")],
        "paid_transactions": txns,
        "user_referral_statuses": [(1, "Menunggu", "2024-02-19T02:11:40Z"), (2, "Berhasil", "2024-02-19T02:11:40Z"), (3, "Tidak Berhasil", "2024-02-19T02:11:40Z")],
        "referral_rewards": [(1, "10 days", "2024-02-20T06:30:00Z", 1)],
    }


def write_tables(spark, folder: str, tables: dict[str, list[tuple]] | None = None) -> str:
    """Write the tables as Parquet, one file per table, into ``folder``."""
    for name, rows in (tables or build_tables()).items():
        df = spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def referral_of(name: str) -> str:
    return _hex(name, "ref")
