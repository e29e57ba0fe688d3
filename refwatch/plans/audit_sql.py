"""DuckDB statements of what the audit queries return, written independently of the Spark plans.

Each constant is one SELECT over the raw tables registered as views under
their own names.  The tests run them with DuckDB and compare the rows with
the Spark queries of the same name.  Shared steps are spelled out once as
SQL fragments and CTEs and composed below.
"""

from __future__ import annotations

_TOKENS = (
    "('', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
_INSTANT = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?(Z|[+-]\d{2}:\d{2})?$"
_WS = r"[\s\p{Z}\x{85}]"


def _nt(x: str) -> str:
    return f"(CASE WHEN {x} IN {_TOKENS} THEN NULL ELSE {x} END)"


def _instant(x: str) -> str:
    date = f"regexp_extract({x}, '{_INSTANT}', 1)"
    clock = f"coalesce(nullif(regexp_extract({x}, '{_INSTANT}', 2), ''), '00:00:00')"
    off = f"regexp_extract({x}, '{_INSTANT}', 3)"
    text = f"{date} || ' ' || {clock} || (CASE WHEN {off} IN ('', 'Z') THEN '+00:00' ELSE {off} END)"
    return f"(CASE WHEN regexp_matches({x}, '{_INSTANT}') THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END)"


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
        f"THEN timezone('UTC', try_cast({x} || ' 00:00:00+00:00' AS TIMESTAMPTZ)) END)"
    )


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda r: upper(r[1]) || lower(r[2:])), '')"
    )


def _label(x: str) -> str:
    return _title(_strip(x))


def _flag(x: str) -> str:
    return (
        f"(CASE WHEN {x} IN ('true', 'True', 'TRUE', '1') THEN true "
        f"WHEN {x} IN ('false', 'False', 'FALSE', '0') THEN false END)"
    )


def _zone(x: str) -> str:
    s = _strip(x)
    names = "(SELECT name FROM pg_timezone_names())"
    return f"(CASE WHEN {s} IN {names} THEN {s} WHEN {_title(s)} IN {names} THEN {_title(s)} END)"


def _local(ts: str, zone: str) -> str:
    return f"(CASE WHEN {ts} IS NOT NULL AND {zone} IS NOT NULL THEN timezone({zone}, timezone('UTC', {ts})) END)"


_CLEAN = {
    "user_referrals": f"""SELECT {_nt('referral_id')} AS referral_id, {_instant(_nt('referral_at'))} AS referral_at,
        {_nt('referee_id')} AS referee_id, {_nt('referee_name')} AS referee_name, {_nt('referee_phone')} AS referee_phone,
        referral_reward_id, {_label(_nt('referral_source'))} AS referral_source, {_nt('referrer_id')} AS referrer_id,
        {_nt('transaction_id')} AS transaction_id, {_instant(_nt('updated_at'))} AS updated_at, user_referral_status_id
        FROM user_referrals""",
    "user_referral_logs": f"""SELECT id, {_nt('user_referral_id')} AS user_referral_id,
        {_nt('source_transaction_id')} AS source_transaction_id, {_instant(_nt('created_at'))} AS created_at,
        {_flag(_nt('is_reward_granted'))} AS is_reward_granted FROM user_referral_logs""",
    "user_logs": f"""SELECT id, {_nt('user_id')} AS user_id, {_nt('name')} AS name, {_nt('phone_number')} AS phone_number,
        {_nt('homeclub')} AS homeclub, {_strip(_nt('timezone_homeclub'))} AS timezone_homeclub,
        {_date(_nt('membership_expired_date'))} AS membership_expired_date, {_flag(_nt('is_deleted'))} AS is_deleted
        FROM user_logs""",
    "lead_logs": f"""SELECT id, {_nt('lead_id')} AS lead_id, {_label(_nt('source_category'))} AS source_category,
        {_nt('preferred_location')} AS preferred_location, {_label(_nt('current_status'))} AS current_status,
        {_instant(_nt('created_at'))} AS created_at, {_strip(_nt('timezone_location'))} AS timezone_location
        FROM lead_logs""",
    "paid_transactions": f"""SELECT {_nt('transaction_id')} AS transaction_id,
        {_label(_nt('transaction_status'))} AS transaction_status, {_instant(_nt('transaction_at'))} AS transaction_at,
        {_nt('transaction_location')} AS transaction_location, {_strip(_nt('timezone_transaction'))} AS timezone_transaction,
        {_label(_nt('transaction_type'))} AS transaction_type FROM paid_transactions""",
    "user_referral_statuses": f"""SELECT id, {_label(_nt('description'))} AS description,
        {_instant(_nt('created_at'))} AS created_at FROM user_referral_statuses""",
    "referral_rewards": f"""SELECT id, {_label(_nt('reward_value'))} AS reward_value,
        {_instant(_nt('created_at'))} AS created_at, reward_type,
        try_cast(nullif(regexp_extract({_nt('reward_value')}, '[0-9]+(\\.[0-9]+)?', 0), '') AS DOUBLE) AS num_reward_days
        FROM referral_rewards""",
}

CLEAN_USER_REFERRALS_SQL = _CLEAN["user_referrals"]
CLEAN_USER_REFERRAL_LOGS_SQL = _CLEAN["user_referral_logs"]
CLEAN_USER_LOGS_SQL = _CLEAN["user_logs"]
CLEAN_LEAD_LOGS_SQL = _CLEAN["lead_logs"]
CLEAN_PAID_TRANSACTIONS_SQL = _CLEAN["paid_transactions"]
CLEAN_USER_REFERRAL_STATUSES_SQL = _CLEAN["user_referral_statuses"]
CLEAN_REFERRAL_REWARDS_SQL = _CLEAN["referral_rewards"]

# Cleaned tables, localised rows and collapsed histories as CTEs.
_BASE = f"""
c_refs AS ({_CLEAN['user_referrals']}),
c_logs AS ({_CLEAN['user_referral_logs']}),
c_members AS (SELECT *, {_local('membership_expired_date', _zone('timezone_homeclub'))} AS membership_expired_date_local
    FROM ({_CLEAN['user_logs']})),
c_leads AS ({_CLEAN['lead_logs']}),
c_txn AS (SELECT *, {_local('transaction_at', _zone('timezone_transaction'))} AS transaction_at_local
    FROM ({_CLEAN['paid_transactions']})),
c_status AS ({_CLEAN['user_referral_statuses']}),
c_reward AS ({_CLEAN['referral_rewards']}),
zone_lookup AS (SELECT user_id, arg_max_null(timezone_homeclub, id) AS referrer_zone FROM c_members
    WHERE user_id IS NOT NULL GROUP BY user_id),
local_refs AS (SELECT r.referral_id, r.referrer_id, z.referrer_zone, r.referral_at,
    {_local('r.referral_at', _zone('z.referrer_zone'))} AS referral_at_local, r.updated_at,
    {_local('r.updated_at', _zone('z.referrer_zone'))} AS updated_at_local
    FROM c_refs r LEFT JOIN zone_lookup z ON r.referrer_id = z.user_id),
local_logs AS (SELECT l.*, {_local('l.created_at', _zone('lr.referrer_zone'))} AS created_at_local
    FROM c_logs l LEFT JOIN local_refs lr ON l.user_referral_id = lr.referral_id),
ranked_logs AS (SELECT *, {{'t': (source_transaction_id IS NOT NULL)::INT, 'h': (created_at IS NOT NULL)::INT,
    'c': coalesce(created_at, TIMESTAMP '0001-01-01'), 'i': -id}} AS rk FROM local_logs),
best_log AS (SELECT user_referral_id,
    max_by(source_transaction_id, rk) FILTER (WHERE source_transaction_id IS NOT NULL) AS source_transaction_id,
    max_by(created_at, rk) FILTER (WHERE created_at IS NOT NULL) AS created_at,
    max_by(created_at_local, rk) FILTER (WHERE created_at_local IS NOT NULL) AS created_at_local,
    max_by(is_reward_granted, rk) FILTER (WHERE is_reward_granted IS NOT NULL) AS is_reward_granted,
    count(*) AS log_rows
    FROM ranked_logs WHERE user_referral_id IS NOT NULL GROUP BY user_referral_id),
member_latest AS (SELECT user_id,
    max_by(name, id) FILTER (WHERE name IS NOT NULL) AS name,
    max_by(phone_number, id) FILTER (WHERE phone_number IS NOT NULL) AS phone_number,
    max_by(homeclub, id) FILTER (WHERE homeclub IS NOT NULL) AS homeclub,
    max_by(timezone_homeclub, id) FILTER (WHERE timezone_homeclub IS NOT NULL) AS timezone_homeclub,
    max_by(membership_expired_date, id) FILTER (WHERE membership_expired_date IS NOT NULL) AS membership_expired_date,
    max_by(membership_expired_date_local, id) FILTER (WHERE membership_expired_date_local IS NOT NULL)
        AS membership_expired_date_local,
    max_by(is_deleted, id) FILTER (WHERE is_deleted IS NOT NULL) AS is_deleted,
    count(*) AS snapshot_count,
    max_by(membership_expired_date, id) FILTER (WHERE membership_expired_date_local IS NOT NULL)
        AS expiry_of_latest_local
    FROM c_members WHERE user_id IS NOT NULL GROUP BY user_id),
lead_first AS (SELECT lead_id,
    min_by(source_category, id) FILTER (WHERE source_category IS NOT NULL) AS source_category,
    min_by(preferred_location, id) FILTER (WHERE preferred_location IS NOT NULL) AS preferred_location,
    min_by(current_status, id) FILTER (WHERE current_status IS NOT NULL) AS current_status,
    min_by(created_at, id) FILTER (WHERE created_at IS NOT NULL) AS created_at,
    min_by(timezone_location, id) FILTER (WHERE timezone_location IS NOT NULL) AS timezone_location,
    count(DISTINCT id) AS snapshot_count
    FROM c_leads WHERE lead_id IS NOT NULL GROUP BY lead_id),
flat AS (SELECT r.referral_id, r.referral_at, lr.referral_at_local, lr.updated_at_local, r.referral_source,
    r.referee_id, r.referee_name, r.referee_phone, r.referrer_id, r.transaction_id, r.referral_reward_id,
    r.user_referral_status_id, b.source_transaction_id, b.created_at_local AS reward_log_at_local,
    b.is_reward_granted, b.user_referral_id IS NOT NULL AS has_log, m.name AS referrer_name,
    m.phone_number AS referrer_phone_number, m.homeclub AS referrer_homeclub,
    m.expiry_of_latest_local AS referrer_membership_expired,
    m.membership_expired_date_local AS referrer_membership_expired_local, m.is_deleted AS referrer_is_deleted,
    s.description AS referral_status, w.num_reward_days, t.transaction_status, t.transaction_at,
    t.transaction_at_local, t.transaction_location, t.transaction_type, ld.source_category AS lead_source_category
    FROM c_refs r
    LEFT JOIN local_refs lr ON r.referral_id = lr.referral_id
    LEFT JOIN best_log b ON r.referral_id = b.user_referral_id
    LEFT JOIN member_latest m ON r.referrer_id = m.user_id
    LEFT JOIN c_status s ON r.user_referral_status_id = s.id
    LEFT JOIN c_reward w ON r.referral_reward_id = w.id
    LEFT JOIN c_txn t ON coalesce(r.transaction_id, b.source_transaction_id) = t.transaction_id
    LEFT JOIN lead_first ld ON r.referee_id = ld.lead_id)"""


def _checks(literal: bool) -> str:
    key = "transaction_id" if literal else "coalesce(transaction_id, source_transaction_id)"
    granted = "(coalesce(is_reward_granted, false) OR NOT has_log)" if literal else "coalesce(is_reward_granted, false)"
    r = "(CASE WHEN referral_at_local IS NOT NULL THEN referral_at END)"
    t = "(CASE WHEN transaction_at_local IS NOT NULL THEN transaction_at END)"
    return f"""SELECT *,
    {r} AS r_at, {t} AS t_at,
    coalesce(num_reward_days > 0, false) AS reward_positive,
    coalesce(referral_status = 'Berhasil', false) AS status_successful,
    coalesce({key} IS NOT NULL AND {_strip(key)} NOT IN ('', 'nan'), false) AS has_transaction_id,
    coalesce(upper(transaction_status) = 'PAID', false) AS transaction_paid,
    coalesce(upper(transaction_type) = 'NEW', false) AS transaction_new,
    coalesce({t} > {r}, false) AS transaction_after_referral,
    coalesce(year(transaction_at_local) = year(referral_at_local)
        AND month(transaction_at_local) = month(referral_at_local), false) AS same_local_month,
    referrer_membership_expired IS NULL OR coalesce(referrer_membership_expired > {r}, false) AS membership_active,
    NOT coalesce(referrer_is_deleted, false) AS referrer_not_deleted,
    {granted} AS reward_granted
    FROM flat"""


_VERDICT = """SELECT *,
    reward_positive AND status_successful AND has_transaction_id AND transaction_paid AND transaction_new
        AND transaction_after_referral AND same_local_month AND membership_active AND referrer_not_deleted
        AND reward_granted AS condition_a,
    coalesce(referral_status IN ('Menunggu', 'Tidak Berhasil'), false) AND NOT reward_positive AS condition_b
    FROM checked"""

_REASON = """SELECT *, condition_a OR condition_b AS is_business_logic_valid,
    CASE WHEN condition_a OR condition_b THEN ''
    ELSE coalesce(nullif(
        CASE WHEN referral_status = 'Berhasil' THEN concat_ws('; ',
                CASE WHEN NOT reward_positive THEN 'no reward value' END,
                CASE WHEN NOT has_transaction_id THEN 'no transaction id' END,
                CASE WHEN NOT transaction_paid THEN 'txn_status=' || coalesce(transaction_status, '') END,
                CASE WHEN NOT transaction_new THEN 'txn_type=' || coalesce(transaction_type, '') END,
                CASE WHEN t_at IS NOT NULL AND r_at IS NOT NULL AND t_at <= r_at THEN 'transaction before referral' END,
                CASE WHEN NOT reward_granted THEN 'reward not granted' END)
            WHEN referral_status IN ('Menunggu', 'Tidak Berhasil') THEN
                CASE WHEN reward_positive THEN 'reward on pending/failed referral' ELSE '' END
            ELSE 'unknown status: ' || coalesce(referral_status, '') END, ''), 'multiple conditions') END AS invalid_reason,
    CASE WHEN referral_source LIKE '%Draft Transaction%' THEN 'Offline'
        WHEN referral_source LIKE '%User Sign Up%' THEN 'Online'
        WHEN referral_source LIKE '%Lead%' THEN coalesce(lead_source_category, 'Unknown') END AS referral_source_category
    FROM verdict"""


def _evaluated(literal: bool = False) -> str:
    return f"WITH {_BASE},\nchecked AS ({_checks(literal)}),\nverdict AS ({_VERDICT}),\nevaluated AS ({_REASON})"


def _blank(x: str) -> str:
    return f"coalesce(CASE WHEN {x} <> 'nan' THEN {x} END, '')"


def _wall(x: str) -> str:
    return f"coalesce(strftime({x}, '%Y-%m-%d %H:%M:%S'), '')"


def _report(literal: bool = False, with_reason: bool = False) -> str:
    reason = ", invalid_reason" if with_reason else ""
    return f"""{_evaluated(literal)},
numbered AS (SELECT referral_id AS n_id, row_number() OVER () AS referral_details_id FROM user_referrals)
SELECT n.referral_details_id, {_blank('e.referral_id')} AS referral_id,
    {_blank(_title('e.referral_source'))} AS referral_source, {_blank('e.referral_source_category')} AS referral_source_category,
    {_wall('e.referral_at_local')} AS referral_at, {_blank('e.referrer_id')} AS referrer_id,
    {_blank('e.referrer_name')} AS referrer_name, {_blank('e.referrer_phone_number')} AS referrer_phone_number,
    {_blank('e.referrer_homeclub')} AS referrer_homeclub, {_blank('e.referee_id')} AS referee_id,
    {_blank('e.referee_name')} AS referee_name, {_blank('e.referee_phone')} AS referee_phone,
    {_blank(_title('e.referral_status'))} AS referral_status,
    coalesce(try_cast(trunc(e.num_reward_days) AS BIGINT), 0) AS num_reward_days,
    {_blank('e.transaction_id')} AS transaction_id, {_blank(_title('e.transaction_status'))} AS transaction_status,
    {_wall('e.transaction_at_local')} AS transaction_at, {_blank('e.transaction_location')} AS transaction_location,
    {_blank(_title('e.transaction_type'))} AS transaction_type, {_wall('e.updated_at_local')} AS updated_at,
    {_wall('e.reward_log_at_local')} AS reward_granted_at, e.is_business_logic_valid{reason}
FROM evaluated e JOIN numbered n ON e.referral_id = n.n_id
ORDER BY n.referral_details_id"""


LOCALIZE_PAID_TRANSACTIONS_SQL = f"""WITH {_BASE}
SELECT transaction_id, transaction_at, timezone_transaction, transaction_at_local FROM c_txn"""

LOCALIZE_MEMBER_EXPIRY_SQL = f"""WITH {_BASE}
SELECT id, user_id, membership_expired_date, timezone_homeclub, membership_expired_date_local FROM c_members"""

LOCALIZE_LEAD_TIMES_SQL = f"""WITH {_BASE}
SELECT id, lead_id, created_at, timezone_location,
    {_local('created_at', _zone('timezone_location'))} AS created_at_local FROM c_leads"""

MEMBER_ZONE_LOOKUP_SQL = f"WITH {_BASE}\nSELECT user_id, referrer_zone FROM zone_lookup"

LOCALIZE_REFERRALS_SQL = f"WITH {_BASE}\nSELECT * FROM local_refs"

LOCALIZE_REFERRAL_LOGS_SQL = f"WITH {_BASE}\nSELECT id, user_referral_id, created_at, created_at_local FROM local_logs"

BEST_LOG_PER_REFERRAL_SQL = f"""WITH {_BASE}
SELECT user_referral_id, source_transaction_id, created_at, created_at_local, is_reward_granted, log_rows FROM best_log"""

MEMBER_LATEST_SNAPSHOT_SQL = f"""WITH {_BASE}
SELECT user_id, name, phone_number, homeclub, timezone_homeclub, membership_expired_date,
    membership_expired_date_local, is_deleted, snapshot_count FROM member_latest"""

LEAD_FIRST_TOUCH_SQL = f"""WITH {_BASE}
SELECT lead_id, source_category, preferred_location, current_status, created_at, timezone_location, snapshot_count
FROM lead_first"""

FLATTEN_REFERRALS_SQL = f"WITH {_BASE}\nSELECT * FROM flat"

SUCCESSFUL_REFERRAL_CHECKS_SQL = f"""{_evaluated()}
SELECT referral_id, reward_positive, status_successful, has_transaction_id, transaction_paid, transaction_new,
    transaction_after_referral, same_local_month, membership_active, referrer_not_deleted, reward_granted
FROM evaluated"""

REFERRAL_VERDICTS_SQL = f"""{_evaluated()}
SELECT referral_id, condition_a, condition_b, is_business_logic_valid FROM evaluated"""

INVALID_REFERRAL_REASONS_SQL = f"""{_evaluated()}
SELECT referral_id, is_business_logic_valid, invalid_reason FROM evaluated"""

FRAUD_SIGNAL_FLAGS_SQL = f"""{_evaluated()}
SELECT referral_id,
    reward_positive AND NOT status_successful AS reward_without_success,
    reward_positive AND NOT has_transaction_id AS reward_without_transaction,
    NOT reward_positive AND transaction_paid AND transaction_after_referral AS paid_without_reward,
    status_successful AND NOT reward_positive AS success_without_reward,
    coalesce(t_at IS NOT NULL AND r_at IS NOT NULL AND t_at < r_at, false) AS transaction_before_referral
FROM evaluated"""

REFERRAL_SOURCE_CATEGORY_SQL = f"""{_evaluated()}
SELECT referral_id, referral_source, referral_source_category FROM evaluated"""

REFERRAL_AUDIT_SQL = _report()
REFERRAL_AUDIT_LITERAL_SQL = _report(literal=True)
REFERRAL_REPORT_WITH_REASONS_SQL = _report(with_reason=True)

REWARDED_UNSUCCESSFUL_REFERRALS_SQL = f"""WITH {_BASE}
SELECT r.referral_id, s.description AS referral_status, r.referral_reward_id, w.num_reward_days
FROM c_refs r JOIN c_status s ON r.user_referral_status_id = s.id JOIN c_reward w ON r.referral_reward_id = w.id
WHERE s.description IN ('Menunggu', 'Tidak Berhasil') AND w.num_reward_days > 0"""

SOURCE_VALUE_MAPPING_SQL = f"""SELECT referral_source AS referral_source_raw,
    {_label(_nt('referral_source'))} AS referral_source,
    CASE WHEN {_label(_nt('referral_source'))} LIKE '%Draft Transaction%' THEN 'Offline'
        WHEN {_label(_nt('referral_source'))} LIKE '%User Sign Up%' THEN 'Online'
        WHEN {_label(_nt('referral_source'))} LIKE '%Lead%' THEN 'Lead' END AS source_kind,
    count(*) AS referral_count
FROM user_referrals GROUP BY referral_source"""

DUPLICATE_LOG_EVENTS_SQL = """SELECT min(id) AS first_id, user_referral_id, source_transaction_id, created_at,
    is_reward_granted, count(*) AS copies, max(id) AS last_id
FROM user_referral_logs GROUP BY ALL HAVING count(*) >= 2"""

LEAD_SNAPSHOT_DUPLICATES_SQL = """SELECT id, min(lead_id) AS lead_id, count(*) AS copies
FROM lead_logs GROUP BY id HAVING count(*) > 1"""

ORACLE_SQL: dict[str, str] = {
    "clean_user_referrals": CLEAN_USER_REFERRALS_SQL,
    "clean_user_referral_logs": CLEAN_USER_REFERRAL_LOGS_SQL,
    "clean_user_logs": CLEAN_USER_LOGS_SQL,
    "clean_lead_logs": CLEAN_LEAD_LOGS_SQL,
    "clean_paid_transactions": CLEAN_PAID_TRANSACTIONS_SQL,
    "clean_user_referral_statuses": CLEAN_USER_REFERRAL_STATUSES_SQL,
    "clean_referral_rewards": CLEAN_REFERRAL_REWARDS_SQL,
    "localize_paid_transactions": LOCALIZE_PAID_TRANSACTIONS_SQL,
    "localize_member_expiry": LOCALIZE_MEMBER_EXPIRY_SQL,
    "localize_lead_times": LOCALIZE_LEAD_TIMES_SQL,
    "member_zone_lookup": MEMBER_ZONE_LOOKUP_SQL,
    "localize_referrals": LOCALIZE_REFERRALS_SQL,
    "localize_referral_logs": LOCALIZE_REFERRAL_LOGS_SQL,
    "best_log_per_referral": BEST_LOG_PER_REFERRAL_SQL,
    "member_latest_snapshot": MEMBER_LATEST_SNAPSHOT_SQL,
    "lead_first_touch": LEAD_FIRST_TOUCH_SQL,
    "flatten_referrals": FLATTEN_REFERRALS_SQL,
    "successful_referral_checks": SUCCESSFUL_REFERRAL_CHECKS_SQL,
    "referral_verdicts": REFERRAL_VERDICTS_SQL,
    "invalid_referral_reasons": INVALID_REFERRAL_REASONS_SQL,
    "fraud_signal_flags": FRAUD_SIGNAL_FLAGS_SQL,
    "referral_source_category": REFERRAL_SOURCE_CATEGORY_SQL,
    "referral_audit": REFERRAL_AUDIT_SQL,
    "referral_audit_literal": REFERRAL_AUDIT_LITERAL_SQL,
    "referral_report_with_reasons": REFERRAL_REPORT_WITH_REASONS_SQL,
    "rewarded_unsuccessful_referrals": REWARDED_UNSUCCESSFUL_REFERRALS_SQL,
}
