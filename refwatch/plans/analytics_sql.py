"""DuckDB statements of what the analytical, catalog and quality jobs return.

Like ``audit_sql``, each constant is one SELECT over the raw tables
registered as views under their own names, written independently of the
Spark plans; the tests compare both.  They build on the cleaned, collapsed
and evaluated CTEs of ``audit_sql``.
"""

from __future__ import annotations

from pyspark.sql.types import StringType

from refwatch.plans.audit_sql import _BASE, _CLEAN, _TOKENS, _evaluated, _zone
from refwatch.sources.schemas import REFERRAL_TABLES, TABLE_SCHEMAS

# The ten checks of a successful referral, in their documented order.
_CHECK_NAMES = (
    "reward_positive",
    "status_successful",
    "has_transaction_id",
    "transaction_paid",
    "transaction_new",
    "transaction_after_referral",
    "same_local_month",
    "membership_active",
    "referrer_not_deleted",
    "reward_granted",
)

# The five fraud signals as columns of the evaluated rows.
_FLAG_NAMES = (
    "reward_without_success",
    "reward_without_transaction",
    "paid_without_reward",
    "success_without_reward",
    "transaction_before_referral",
)
_FLAGGED = """SELECT *,
    reward_positive AND NOT status_successful AS reward_without_success,
    reward_positive AND NOT has_transaction_id AS reward_without_transaction,
    NOT reward_positive AND transaction_paid AND transaction_after_referral AS paid_without_reward,
    status_successful AND NOT reward_positive AS success_without_reward,
    coalesce(t_at IS NOT NULL AND r_at IS NOT NULL AND t_at < r_at, false) AS transaction_before_referral
    FROM evaluated"""

_HOURS = "/ 3600000000.0"
_POSITIVE_DAYS = "coalesce(sum(num_reward_days) FILTER (WHERE num_reward_days > 0), 0)::DOUBLE"

TOP_REFERRERS_BY_REWARD_DAYS_SQL = f"""{_evaluated()},
per_referrer AS (SELECT referrer_homeclub AS homeclub, referrer_id, sum(num_reward_days) AS reward_days,
    count(*) AS referrals FROM evaluated WHERE condition_a AND referrer_id IS NOT NULL
    GROUP BY referrer_homeclub, referrer_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY homeclub
    ORDER BY reward_days DESC, referrals DESC, referrer_id) AS rnk FROM per_referrer)
SELECT homeclub, rnk::INT AS rank, referrer_id, reward_days::DOUBLE AS reward_days, referrals
FROM ranked WHERE rnk <= 5"""

_LINKS = """SELECT r.referral_id, coalesce(r.transaction_id, b.source_transaction_id) AS transaction_key,
    CASE WHEN r.transaction_id IS NOT NULL THEN 'referral' WHEN b.source_transaction_id IS NOT NULL THEN 'log' END
        AS key_source,
    coalesce(coalesce(r.transaction_id, b.source_transaction_id)
        IN (SELECT transaction_id FROM paid_transactions WHERE transaction_id IS NOT NULL), false) AS matched
FROM c_refs r LEFT JOIN best_log b ON r.referral_id = b.user_referral_id"""

REFERRAL_TRANSACTION_LINKS_SQL = f"WITH {_BASE}\n{_LINKS}"

SHARED_TRANSACTION_REFERRALS_SQL = f"""WITH {_BASE},
links AS (SELECT r.referral_id, coalesce(r.transaction_id, b.source_transaction_id) AS transaction_key,
    s.description AS status
    FROM c_refs r LEFT JOIN best_log b ON r.referral_id = b.user_referral_id
    LEFT JOIN c_status s ON r.user_referral_status_id = s.id)
SELECT transaction_key, count(*) AS referrals, count(*) FILTER (WHERE status = 'Berhasil') AS successful_referrals,
    transaction_key IN (SELECT transaction_id FROM paid_transactions WHERE transaction_id IS NOT NULL) AS matched,
    list_sort(list(referral_id)) AS referral_ids
FROM links WHERE transaction_key IS NOT NULL GROUP BY transaction_key HAVING count(*) >= 2"""

REPEATED_REFEREE_PHONES_SQL = f"""WITH c_refs AS ({_CLEAN['user_referrals']}),
c_members AS ({_CLEAN['user_logs']}),
member_phones AS (SELECT DISTINCT phone_number FROM c_members WHERE phone_number IS NOT NULL),
per_phone AS (SELECT referee_phone, count(*) AS referrals, count(DISTINCT referrer_id) AS distinct_referrers,
    referee_phone IN (SELECT phone_number FROM member_phones) AS is_member_phone
    FROM c_refs WHERE referee_phone IS NOT NULL GROUP BY referee_phone)
SELECT * FROM per_phone WHERE referrals >= 2 OR is_member_phone"""


def _changes(col: str, out: str) -> str:
    prior = (
        f"last_value({col} IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY id "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return f"({col} IS NOT NULL AND {prior} IS NOT NULL AND {col} <> {prior})::INT AS {out}"


MEMBER_SNAPSHOT_CHANGES_SQL = f"""WITH c_members AS ({_CLEAN['user_logs']}),
marked AS (SELECT user_id, is_deleted, {_changes('name', 'n')}, {_changes('phone_number', 'p')},
    {_changes('homeclub', 'c')}, {_changes('timezone_homeclub', 'z')} FROM c_members)
SELECT user_id, count(*) AS snapshots, sum(n)::BIGINT AS name_changes, sum(p)::BIGINT AS phone_changes,
    sum(c)::BIGINT AS club_changes, sum(z)::BIGINT AS zone_changes, coalesce(bool_or(is_deleted), false) AS ever_deleted
FROM marked GROUP BY user_id"""

TRANSACTION_LAG_STATS_SQL = f"""{_evaluated()},
lags AS (SELECT referral_source_category, (epoch_us(t_at) - epoch_us(r_at)) {_HOURS} AS lag_hours
    FROM evaluated WHERE r_at IS NOT NULL AND t_at IS NOT NULL)
SELECT referral_source_category, count(*) AS linked_referrals, min(lag_hours) AS min_lag_hours,
    max(lag_hours) AS max_lag_hours, avg(lag_hours) AS mean_lag_hours,
    count(*) FILTER (WHERE lag_hours < 0) AS negative_lags
FROM lags GROUP BY referral_source_category"""

REFERRAL_LOG_ACTIVITY_SQL = f"""WITH c_refs AS ({_CLEAN['user_referrals']}),
c_logs AS ({_CLEAN['user_referral_logs']}),
per_key AS (SELECT user_referral_id, count(*) AS log_rows, count(*) FILTER (WHERE is_reward_granted) AS granted_rows,
    count(DISTINCT source_transaction_id) AS distinct_source_transactions,
    min(created_at) AS first_log_at, max(created_at) AS last_log_at
    FROM c_logs GROUP BY user_referral_id)
SELECT r.referral_id, coalesce(k.log_rows, 0) AS log_rows, coalesce(k.granted_rows, 0) AS granted_rows,
    coalesce(k.distinct_source_transactions, 0) AS distinct_source_transactions, k.first_log_at, k.last_log_at
FROM c_refs r LEFT JOIN per_key k ON r.referral_id = k.user_referral_id"""

LOGS_BEFORE_REFERRAL_SQL = f"""WITH c_refs AS ({_CLEAN['user_referrals']}),
c_logs AS ({_CLEAN['user_referral_logs']})
SELECT l.id, l.user_referral_id, l.created_at, r.referral_at,
    (epoch_us(r.referral_at) - epoch_us(l.created_at)) {_HOURS} AS hours_before
FROM c_logs l JOIN c_refs r ON l.user_referral_id = r.referral_id
WHERE l.created_at < r.referral_at"""

LEAD_CONVERSION_SUMMARY_SQL = f"""{_evaluated()},
per_lead AS (SELECT referee_id, bool_or(referral_status = 'Berhasil') AS success, bool_or(condition_a) AS clean
    FROM evaluated WHERE referee_id IS NOT NULL GROUP BY referee_id)
SELECT f.source_category, count(DISTINCT f.lead_id) AS leads, count(p.referee_id) AS referred_leads,
    count(*) FILTER (WHERE p.success) AS successful_leads, count(*) FILTER (WHERE p.clean) AS clean_success_leads
FROM lead_first f LEFT JOIN per_lead p ON f.lead_id = p.referee_id GROUP BY f.source_category"""

DAILY_REFERRAL_FUNNEL_SQL = f"""{_evaluated()}
SELECT CAST(referral_at_local AS DATE) AS referral_date, count(*) AS referrals,
    count(*) FILTER (WHERE has_transaction_id) AS with_transaction, count(*) FILTER (WHERE transaction_paid) AS paid,
    count(*) FILTER (WHERE status_successful) AS successful, count(*) FILTER (WHERE is_business_logic_valid) AS valid
FROM evaluated GROUP BY CAST(referral_at_local AS DATE)"""

GRANTED_REWARDS_RECONCILIATION_SQL = f"""{_evaluated()}
SELECT referral_id, referral_status, num_reward_days, is_business_logic_valid, invalid_reason
FROM evaluated WHERE is_reward_granted AND NOT condition_a"""

REFERRER_AUDIT_SUMMARY_SQL = f"""{_evaluated()},
flagged AS ({_FLAGGED})
SELECT referrer_id, referrer_id IN (SELECT user_id FROM c_members WHERE user_id IS NOT NULL) AS referrer_known,
    count(*) AS referrals, count(*) FILTER (WHERE is_business_logic_valid) AS valid_referrals,
    count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid_referrals,
    count(*) FILTER (WHERE {' OR '.join(_FLAG_NAMES)}) AS flagged_referrals,
    {_POSITIVE_DAYS} AS reward_days
FROM flagged WHERE referrer_id IS NOT NULL GROUP BY referrer_id"""

_CLUB_MEASURES = f"""count(*) AS referrals, count(*) FILTER (WHERE referral_status = 'Berhasil') AS successful,
    count(*) FILTER (WHERE is_business_logic_valid) AS valid, {_POSITIVE_DAYS} AS reward_days"""

CLUB_MONTHLY_REFERRALS_SQL = f"""{_evaluated()},
e AS (SELECT referrer_homeclub AS homeclub, strftime(referral_at_local, '%Y-%m') AS month, referral_status,
    is_business_logic_valid, num_reward_days FROM evaluated)
SELECT 'club_month' AS level, homeclub, month, {_CLUB_MEASURES} FROM e GROUP BY homeclub, month
UNION ALL SELECT 'club', homeclub, NULL, {_CLUB_MEASURES} FROM e GROUP BY homeclub
UNION ALL SELECT 'all', NULL, NULL, {_CLUB_MEASURES} FROM e"""

STATUS_REWARD_CUBE_SQL = f"""WITH c_refs AS ({_CLEAN['user_referrals']}),
c_status AS ({_CLEAN['user_referral_statuses']}),
c_reward AS ({_CLEAN['referral_rewards']}),
j AS (SELECT s.description AS referral_status, w.num_reward_days FROM c_refs r
    LEFT JOIN c_status s ON r.user_referral_status_id = s.id LEFT JOIN c_reward w ON r.referral_reward_id = w.id)
SELECT grouping(referral_status, num_reward_days)::INT AS grouping_level, referral_status, num_reward_days,
    count(*) AS referrals
FROM j GROUP BY CUBE (referral_status, num_reward_days)"""

INVALID_REASON_FREQUENCY_SQL = f"""{_evaluated()},
msgs AS (SELECT DISTINCT referral_id, unnest(string_split(invalid_reason, '; ')) AS message
    FROM evaluated WHERE NOT is_business_logic_valid),
counts AS (SELECT message, count(*) AS referrals FROM msgs GROUP BY message)
SELECT message, referrals, (rank() OVER (ORDER BY referrals DESC))::INT AS rank FROM counts"""

FRAUD_FLAG_COMBINATIONS_SQL = f"""{_evaluated()},
flagged AS ({_FLAGGED})
SELECT {', '.join(_FLAG_NAMES)}, ({' + '.join(f'{f}::INT' for f in _FLAG_NAMES)})::INT AS flags_raised,
    count(*) FILTER (WHERE is_business_logic_valid) AS valid_referrals,
    count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid_referrals
FROM flagged GROUP BY {', '.join(_FLAG_NAMES)}"""

_FAILED = " + ".join(f"(NOT {c})::INT" for c in _CHECK_NAMES)
CHECK_FAILURE_COUNTS_SQL = f"""{_evaluated()},
s AS (SELECT *, {_FAILED} AS failed FROM evaluated WHERE referral_status = 'Berhasil')
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS check_name, {i}::INT AS check_order, count(*) FILTER (WHERE NOT {c}) AS failing_rows, "
    f"count(*) FILTER (WHERE NOT {c} AND failed = 1) AS only_failure FROM s"
    for i, c in enumerate(_CHECK_NAMES, start=1)
)

RULE_MATCH_COUNTS_SQL = f"""{_evaluated()},
flagged AS ({_FLAGGED}),
total AS (SELECT count(*) AS n FROM flagged)
""" + "\nUNION ALL ".join(
    f"SELECT '{r}' AS rule, (SELECT count(*) FROM flagged WHERE {r}) AS matched_referrals, "
    f"CASE WHEN n = 0 THEN 0.0 ELSE (SELECT count(*) FROM flagged WHERE {r}) / n END AS share FROM total"
    for r in ("condition_a", "condition_b", *_FLAG_NAMES)
)

ORPHAN_REFERRAL_LOGS_SQL = f"""WITH c_refs AS ({_CLEAN['user_referrals']}),
c_logs AS ({_CLEAN['user_referral_logs']})
SELECT user_referral_id, count(*) AS log_rows, count(*) FILTER (WHERE is_reward_granted) AS granted_rows,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM c_logs WHERE user_referral_id NOT IN (SELECT referral_id FROM c_refs WHERE referral_id IS NOT NULL)
GROUP BY user_referral_id"""

UNUSABLE_ZONE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, {col} AS zone_value, count(*) AS row_count FROM {table} "
    f"WHERE {_zone(col)} IS NULL GROUP BY {col}"
    for table, col in (
        ("user_logs", "timezone_homeclub"),
        ("lead_logs", "timezone_location"),
        ("paid_transactions", "timezone_transaction"),
    )
)


def _link(name: str, source: str, considered: str, unmatched: str) -> str:
    return (
        f"SELECT '{name}' AS link, count(*) FILTER (WHERE {considered}) AS keyed_rows, "
        f"count(*) FILTER (WHERE {considered} AND {unmatched}) AS unmatched_rows FROM {source}"
    )


UNMATCHED_REFERENCE_COUNTS_SQL = f"""WITH {_BASE},
links AS ({_LINKS})
""" + "\nUNION ALL ".join(
    (
        _link("referrer", "c_refs", "referrer_id IS NOT NULL",
              "referrer_id NOT IN (SELECT user_id FROM c_members WHERE user_id IS NOT NULL)"),
        _link("status", "c_refs", "true",
              "NOT coalesce(user_referral_status_id IN (SELECT id FROM c_status WHERE id IS NOT NULL), false)"),
        _link("reward", "c_refs", "referral_reward_id IS NOT NULL",
              "referral_reward_id NOT IN (SELECT id FROM c_reward WHERE id IS NOT NULL)"),
        _link("transaction", "links", "transaction_key IS NOT NULL", "NOT matched"),
        _link("lead", "c_refs",
              "referee_id IS NOT NULL AND referral_source NOT LIKE '%Draft Transaction%' "
              "AND referral_source NOT LIKE '%User Sign Up%' AND referral_source LIKE '%Lead%'",
              "referee_id NOT IN (SELECT lead_id FROM c_leads WHERE lead_id IS NOT NULL)"),
        _link("log", "c_logs", "true",
              "NOT coalesce(user_referral_id IN (SELECT referral_id FROM c_refs WHERE referral_id IS NOT NULL), false)"),
    )
)

REFERRER_BURST_WINDOWS_SQL = f"""WITH c_refs AS ({_CLEAN['user_referrals']})
SELECT referral_id, referrer_id, referral_at, count(*) OVER (PARTITION BY referrer_id ORDER BY referral_at
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS referrals_7d
FROM c_refs WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL"""

LATE_ARRIVING_LOGS_SQL = f"""WITH c_logs AS ({_CLEAN['user_referral_logs']}),
seen AS (SELECT id, user_referral_id, created_at,
    max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM c_logs)
SELECT id, user_referral_id, created_at, (epoch_us(seen_max) - epoch_us(created_at)) {_HOURS} AS lateness_hours
FROM seen WHERE created_at IS NOT NULL AND seen_max > created_at + INTERVAL 24 HOURS"""

NULL_TOKEN_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {f.name} IN {_TOKENS}) AS token_values FROM {table}"
    for table in REFERRAL_TABLES
    for f in TABLE_SCHEMAS[table].fields
    if isinstance(f.dataType, StringType)
)
