"""DuckDB statements of what the jobs in :mod:`hsaflow.plans.jobs` return.

Each constant restates one job in plain SQL over the feed tables as stored
(views named ``members``, ``dependents``, ``claims``, ``claim_details``,
``transactions`` and ``feed_lines``), written independently of the Spark
plans: direct joins, window functions and row-by-row definitions where the
Spark jobs pre-aggregate, telescope or expand counted groups. The tests run
both and compare the rows. Jobs whose result is approximate or depends on a
hash that differs between engines have no statement here.
"""

from __future__ import annotations

from hsaflow.functions.parsing import MONEY_PATTERN, PERSON_ID_PATTERN, TIMESTAMP_PATTERN

AS_OF_YEAR = 2015
AS_OF_TS = "TIMESTAMP '2015-01-01 00:00:00'"
CADENCE_START = "TIMESTAMP '2013-01-01 00:00:00'"
CADENCE_END = "TIMESTAMP '2014-01-01 00:00:00'"
CUTOFF = "TIMESTAMP '2014-01-01 00:00:00'"


def _re(p: str) -> str:
    return p.strip("^$")


def ts(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{_re(TIMESTAMP_PATTERN)}') THEN try_cast(trim({c}) AS TIMESTAMP) END)"


def money(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{_re(MONEY_PATTERN)}') THEN try_cast(trim({c}) AS DECIMAL(18,3)) END)"


def pid(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{_re(PERSON_ID_PATTERN)}') THEN try_cast(trim({c}) AS INTEGER) END)"


def txt(c: str) -> str:
    return f"nullif(trim({c}), '')"


def month(c: str) -> str:
    return f"strftime({c}, '%Y-%m')"


TYPED = {
    "t_members": f"""SELECT try_cast(member_id AS BIGINT) AS member_id, {txt('state')} AS state, {txt('zip')} AS zip,
        {txt('gender')} AS gender, try_cast(birth_year AS INTEGER) AS birth_year, {ts('effective_date')} AS effective_date
        FROM members WHERE member_id IS NOT NULL""",
    "t_dependents": f"""SELECT try_cast(member_id AS BIGINT) AS member_id, {pid('dependent_id')} AS dependent_id,
        {txt('relationship')} AS relationship, try_cast(birth_year AS INTEGER) AS birth_year, {txt('gender')} AS gender,
        {txt('state')} AS state, {txt('zip')} AS zip FROM dependents WHERE member_id IS NOT NULL""",
    "t_claims": f"""SELECT try_cast(claim_id AS BIGINT) AS claim_id, try_cast(member_id AS BIGINT) AS member_id,
        {pid('dependent_id')} AS dependent_id, {txt('claim_type')} AS claim_type, {ts('date_received')} AS date_received,
        {ts('date_processed')} AS date_processed, {ts('service_start')} AS service_start, {ts('service_end')} AS service_end,
        {money('repriced_amount')} AS repriced_amount, {money('patient_amount')} AS patient_amount,
        CAST(received_at AS TIMESTAMP) AS received_at FROM claims WHERE claim_id IS NOT NULL""",
    "t_details": f"""SELECT try_cast(claim_id AS BIGINT) AS claim_id, {txt('cpt_code')} AS cpt_code
        FROM claim_details WHERE claim_id IS NOT NULL""",
    "t_tx": f"""SELECT try_cast(member_id AS BIGINT) AS member_id, {money('amount')} AS amount, {txt('category')} AS category,
        {ts('payment_date')} AS payment_date, CAST(received_at AS TIMESTAMP) AS received_at
        FROM transactions WHERE member_id IS NOT NULL""",
    "hh": """SELECT m.member_id, m.state, m.zip, m.gender, m.birth_year, m.effective_date, d.dependent_id, d.relationship,
        d.birth_year AS dependent_birth_year, d.gender AS dependent_gender, d.state AS dependent_state, d.zip AS dependent_zip
        FROM t_members m JOIN t_dependents d ON m.member_id = d.member_id""",
    "lines": """SELECT c.claim_id, c.member_id, c.dependent_id, c.claim_type, c.date_received, c.date_processed,
        c.service_start, c.service_end, c.repriced_amount, c.patient_amount, d.cpt_code
        FROM t_claims c JOIN t_details d ON c.claim_id = d.claim_id""",
    "member_table": """SELECT member_id, dependent_id, state, zip, gender, birth_year, effective_date, relationship,
        dependent_birth_year, dependent_gender, dependent_state, dependent_zip FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, dependent_id ORDER BY state DESC NULLS LAST,
            zip DESC NULLS LAST, gender DESC NULLS LAST, birth_year DESC NULLS LAST, effective_date DESC NULLS LAST,
            relationship DESC NULLS LAST, dependent_birth_year DESC NULLS LAST, dependent_gender DESC NULLS LAST,
            dependent_state DESC NULLS LAST, dependent_zip DESC NULLS LAST) AS rn
        FROM hh WHERE dependent_id IS NOT NULL) WHERE rn = 1""",
    "tx_table": """SELECT member_id, category, payment_date, max(amount) AS amount, CAST(count(*) - 1 AS BIGINT) AS collapsed
        FROM t_tx WHERE category IS NOT NULL AND payment_date IS NOT NULL GROUP BY member_id, category, payment_date""",
    "deposits": f"""SELECT member_id, CAST(year(payment_date) AS INTEGER) AS year, payment_date, category, amount FROM t_tx
        WHERE category IN ('ContEmployee', 'ContEmployer') AND payment_date IS NOT NULL""",
}


def claims_table_over(claims: str) -> str:
    """Keyed claims table SQL over a typed claims relation named ``claims``."""
    return f"""SELECT member_id, claim_id, date_processed, dependent_id, claim_type, date_received, service_start,
        service_end, repriced_amount, patient_amount, cpt_code FROM (
        SELECT c.*, d.cpt_code, row_number() OVER (PARTITION BY c.member_id, c.claim_id, c.date_processed
            ORDER BY d.cpt_code DESC NULLS LAST, c.dependent_id DESC NULLS LAST, c.claim_type DESC NULLS LAST,
            c.date_received DESC NULLS LAST, c.service_start DESC NULLS LAST, c.service_end DESC NULLS LAST,
            c.repriced_amount DESC NULLS LAST, c.patient_amount DESC NULLS LAST) AS rn
        FROM {claims} c JOIN t_details d ON c.claim_id = d.claim_id
        WHERE c.member_id IS NOT NULL AND c.date_processed IS NOT NULL) WHERE rn = 1"""


TYPED["claims_table"] = claims_table_over("t_claims")

# Order in which the named relations may reference one another.
_ORDER = ["t_members", "t_dependents", "t_claims", "t_details", "t_tx", "hh", "lines", "member_table",
          "claims_table", "tx_table", "deposits"]


def with_typed(body: str, *names: str) -> str:
    """``body`` preceded by the named relations it uses (and those they use)."""
    needs = {"hh": {"t_members", "t_dependents"}, "lines": {"t_claims", "t_details"},
             "member_table": {"hh"}, "claims_table": {"t_claims", "t_details"}, "tx_table": {"t_tx"},
             "deposits": {"t_tx"}}
    want = set(names)
    while True:
        more = set().union(*[needs.get(n, set()) for n in want]) - want
        if not more:
            break
        want |= more
    ctes = ",\n".join(f"{n} AS ({TYPED[n]})" for n in _ORDER if n in want)
    return f"WITH {ctes}\n{body}"


def _age(c: str) -> str:
    return f"CAST({AS_OF_YEAR} - {c} AS INTEGER)"


# Typed reads ------------------------------------------------------------------------------------

READ_MEMBERS_SQL = with_typed("SELECT * FROM t_members", "t_members")
READ_DEPENDENTS_SQL = with_typed("SELECT * FROM t_dependents", "t_dependents")
READ_CLAIMS_SQL = with_typed("SELECT * FROM t_claims", "t_claims")
READ_CLAIM_DETAILS_SQL = with_typed("SELECT * FROM t_details", "t_details")
READ_TRANSACTIONS_SQL = with_typed("SELECT * FROM t_tx", "t_tx")


def _quality(feed: str, id_col: str, cols: str, dates: list[str], amounts: list[str]) -> str:
    def bad(cs, parse):
        if not cs:
            return "0"
        return " + ".join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND {parse(c)} IS NULL)" for c in cs)
    return f"""SELECT '{feed}' AS feed, count(*) AS rows, count(*) FILTER (WHERE {id_col} IS NULL) AS header_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {feed})) AS repeated_rows,
        CAST({bad(dates, ts)} AS BIGINT) AS bad_dates, CAST({bad(amounts, money)} AS BIGINT) AS bad_amounts FROM {feed}"""


FEED_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join([
    _quality("members", "member_id", "*", ["effective_date"], []),
    _quality("dependents", "member_id", "*", [], []),
    _quality("claims", "claim_id", "*", ["date_received", "date_processed", "service_start", "service_end"],
             ["repriced_amount", "patient_amount"]),
    _quality("claim_details", "claim_id", "*", [], []),
    _quality("transactions", "member_id", "*", ["payment_date"], ["amount"]),
])

NORMALIZE_DEPENDENT_ID_SQL = f"""SELECT dependent_id AS raw_id, {pid('dependent_id')} AS person_id, count(*) AS rows
FROM (SELECT dependent_id FROM claims UNION ALL SELECT dependent_id FROM dependents)
WHERE dependent_id IS NOT NULL GROUP BY dependent_id"""

# Raw loader lines -------------------------------------------------------------------------------

_NOT_HEADER = "NOT coalesce(lower(trim(split_part(line, ',', 1))) IN ('newmemberid', 'newclaimid'), false)"
DROP_HEADERS_SQL = f"SELECT file_name, line_no, line FROM feed_lines WHERE {_NOT_HEADER}"
ROUTE_RECORDS_SQL = f"""SELECT file_name, line_no,
    CASE len(string_split(line, ',')) WHEN 12 THEN 'household' WHEN 11 THEN 'claim' WHEN 4 THEN 'transaction' END AS record_type,
    string_split(line, ',') AS fields
FROM feed_lines WHERE {_NOT_HEADER} AND len(string_split(line, ',')) IN (12, 11, 4)"""
REJECTED_RECORDS_SQL = f"""SELECT file_name, line_no, CASE WHEN trim(line) = '' THEN 'empty' ELSE 'field_count' END AS reason,
    CAST(len(string_split(line, ',')) AS INTEGER) AS fields_found, line
FROM feed_lines WHERE {_NOT_HEADER} AND len(string_split(line, ',')) NOT IN (12, 11, 4)"""

# Column derivations -----------------------------------------------------------------------------

MONTH_KEY_SQL = f"""SELECT claim_id, service_start AS raw, {month(ts('service_start'))} AS month
FROM claims WHERE claim_id IS NOT NULL"""
DATE_PARTS_SQL = f"""SELECT member_id, payment_date AS raw, CAST(year({ts('payment_date')}) AS INTEGER) AS year,
    CAST(month({ts('payment_date')}) AS INTEGER) AS month, CAST(day({ts('payment_date')}) AS INTEGER) AS day
FROM transactions WHERE member_id IS NOT NULL"""
AGES_SQL = with_typed(f"""SELECT member_id, dependent_id, birth_year, {_age('birth_year')} AS age FROM (
    SELECT member_id, dependent_id, birth_year FROM t_dependents
    UNION SELECT member_id, CAST(NULL AS INTEGER), birth_year FROM t_members)""", "t_members", "t_dependents")
TENURE_MONTHS_SQL = with_typed(f"""SELECT DISTINCT member_id, effective_date,
    CAST(date_sub('month', effective_date, {AS_OF_TS}) AS BIGINT) AS tenure_months FROM t_members""", "t_members")
YEAR_THIRD_SQL = with_typed("""SELECT member_id, amount, category, payment_date,
    CASE WHEN month(payment_date) BETWEEN 1 AND 4 THEN '1' WHEN month(payment_date) BETWEEN 5 AND 8 THEN '2'
         WHEN month(payment_date) BETWEEN 9 AND 12 THEN '3' ELSE '0' END AS third FROM t_tx""", "t_tx")
CLAIM_PROCESSING_DAYS_SQL = with_typed("""SELECT claim_id, member_id, date_processed,
    CAST(date_diff('day', CAST(service_end AS DATE), CAST(date_received AS DATE)) AS INTEGER) AS days_to_receive,
    CAST(date_diff('day', CAST(date_received AS DATE), CAST(date_processed AS DATE)) AS INTEGER) AS days_to_process
FROM t_claims""", "t_claims")

# Joins ------------------------------------------------------------------------------------------

HOUSEHOLDS_SQL = with_typed("SELECT * FROM hh", "hh")
CLAIM_LINES_SQL = with_typed("SELECT * FROM lines", "lines")
PATIENT_CLAIMS_SQL = with_typed(f"""SELECT c.claim_id, c.member_id, c.dependent_id, c.service_start, c.patient_amount,
    h.relationship, {_age('h.dependent_birth_year')} AS age
FROM t_claims c JOIN hh h ON c.member_id = h.member_id AND c.dependent_id = h.dependent_id""", "t_claims", "hh")
MEMBER_TRANSACTIONS_SQL = with_typed("""SELECT * FROM t_tx WHERE member_id IN (SELECT member_id FROM t_members)""",
                                     "t_tx", "t_members")
ORPHAN_CLAIMS_SQL = with_typed("""SELECT k.claim_id, k.member_id, k.dependent_id,
    CASE WHEN k.member_id IS NULL OR k.member_id NOT IN (SELECT member_id FROM t_members) THEN 'unknown_member'
         WHEN k.dependent_id IS NULL THEN 'null_person' ELSE 'unknown_person' END AS reason
FROM (SELECT DISTINCT claim_id, member_id, dependent_id FROM t_claims) k
WHERE NOT EXISTS (SELECT 1 FROM hh h WHERE h.member_id = k.member_id AND h.dependent_id = k.dependent_id)""",
                               "t_claims", "hh")
MEMBERS_WITHOUT_DEPENDENTS_SQL = with_typed("""SELECT DISTINCT m.member_id,
    EXISTS (SELECT 1 FROM t_tx t WHERE t.member_id = m.member_id AND t.category IN ('ContEmployee', 'ContEmployer'))
        AS has_deposits
FROM t_members m WHERE NOT EXISTS (SELECT 1 FROM t_dependents d WHERE d.member_id = m.member_id)""",
                                            "t_members", "t_dependents", "t_tx")

# Versions and copies ----------------------------------------------------------------------------

LATEST_CLAIM_VERSIONS_SQL = with_typed("""SELECT claim_id, member_id, dependent_id, claim_type, date_processed,
    service_start, repriced_amount, patient_amount, received_at, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY date_processed DESC NULLS LAST,
        received_at DESC NULLS LAST, member_id DESC NULLS LAST, dependent_id DESC NULLS LAST,
        claim_type DESC NULLS LAST, service_start DESC NULLS LAST, repriced_amount DESC NULLS LAST,
        patient_amount DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY claim_id) AS versions
    FROM (SELECT DISTINCT * FROM t_claims)) WHERE rn = 1""", "t_claims")
DISTINCT_TRANSACTIONS_SQL = with_typed("""SELECT member_id, amount, category, payment_date,
    min(received_at) AS received_at, count(*) AS copies
FROM t_tx GROUP BY member_id, amount, category, payment_date""", "t_tx")
MEMBER_TIMELINE_SQL = with_typed("""SELECT member_id,
    row_number() OVER (PARTITION BY member_id ORDER BY payment_date, category NULLS FIRST, amount NULLS FIRST,
        received_at) AS position,
    payment_date, category, amount, min(payment_date) OVER (PARTITION BY member_id) AS first_seen
FROM t_tx WHERE payment_date IS NOT NULL""", "t_tx")

# File-path reports ------------------------------------------------------------------------------

MONTHLY_MEMBER_VISITS_SQL = with_typed(f"""SELECT member_id, dependent_id, {month('service_start')} AS month,
    count(*) AS visits FROM t_claims GROUP BY ALL""", "t_claims")
MONTHLY_NET_FLOW_SQL = with_typed(f"""SELECT member_id, {month('payment_date')} AS month,
    CAST(sum(amount) AS DOUBLE) AS net_flow, count(*) AS movements
FROM t_tx WHERE payment_date IS NOT NULL GROUP BY ALL""", "t_tx")
MONTHLY_PATIENT_SPEND_SQL = with_typed(f"""SELECT member_id, {month('service_start')} AS month,
    CAST(sum(patient_amount) AS DOUBLE) AS amount_spent, count(*) AS claims
FROM t_claims WHERE member_id IS NOT NULL AND service_start IS NOT NULL GROUP BY ALL""", "t_claims")
MONTHLY_VISITS_BY_AGE_SQL = with_typed(f"""SELECT {_age('h.dependent_birth_year')} AS age,
    {month('l.service_start')} AS month, count(*) AS visits
FROM lines l JOIN hh h ON l.member_id = h.member_id AND l.dependent_id = h.dependent_id GROUP BY ALL""",
                                       "lines", "hh")


def _flow_spend(tx: str, claims: str) -> str:
    return f"""a AS (SELECT member_id, {month('payment_date')} AS month, sum(amount) AS bal FROM {tx}
        WHERE member_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY ALL),
    s AS (SELECT member_id, {month('service_start')} AS month, sum(patient_amount) AS sp FROM {claims}
        WHERE member_id IS NOT NULL AND service_start IS NOT NULL GROUP BY ALL)"""


MONTHLY_BALANCE_VS_SPEND_SQL = with_typed(f""", {_flow_spend('t_tx', 't_claims')}
SELECT a.member_id, a.month, CAST(a.bal AS DOUBLE) AS account_balance, CAST(s.sp AS DOUBLE) AS amount_spent
FROM a JOIN s ON a.member_id = s.member_id AND a.month = s.month""", "t_tx", "t_claims")

MEMBER_MONTHLY_SUMMARY_SQL = with_typed(f""", v AS (SELECT member_id, {month('service_start')} AS month, count(*) AS visits,
        sum(patient_amount) AS sp FROM t_claims WHERE member_id IS NOT NULL AND service_start IS NOT NULL GROUP BY ALL),
    f AS (SELECT member_id, {month('payment_date')} AS month, sum(amount) AS fl FROM t_tx
        WHERE payment_date IS NOT NULL GROUP BY ALL),
    k AS (SELECT member_id, month FROM v UNION SELECT member_id, month FROM f)
SELECT k.member_id, k.month, CAST(coalesce(v.visits, 0) AS BIGINT) AS visits, CAST(f.fl AS DOUBLE) AS net_flow,
    CAST(v.sp AS DOUBLE) AS amount_spent
FROM k LEFT JOIN v ON k.member_id = v.member_id AND k.month = v.month
LEFT JOIN f ON k.member_id = f.member_id AND k.month = f.month""", "t_claims", "t_tx")

COUNT_AGE_PROCEDURE_SQL = with_typed(f"""SELECT {_age('h.dependent_birth_year')} AS age, l.cpt_code, count(*) AS cases
FROM lines l JOIN hh h ON l.member_id = h.member_id AND l.dependent_id = h.dependent_id GROUP BY ALL""",
                                     "lines", "hh")


def _flag(v: str) -> str:
    return f"""CASE WHEN rn = 1 THEN CASE WHEN {v} > 0 THEN 'T' ELSE 'F' END
        WHEN {v} IS NOT NULL AND (prev IS NULL OR {v} > prev) THEN 'T' ELSE 'F' END"""


YEARLY_TOTALS_SQL = with_typed("""SELECT member_id, CAST(year(payment_date) AS INTEGER) AS year,
    CAST(sum(amount) AS DOUBLE) AS total FROM t_tx WHERE payment_date IS NOT NULL GROUP BY ALL""", "t_tx")
YEARLY_INCREASE_FLAG_SQL = with_typed(f""", t AS (SELECT member_id, CAST(year(payment_date) AS INTEGER) AS year,
        sum(amount) AS total FROM t_tx WHERE payment_date IS NOT NULL GROUP BY ALL),
    w AS (SELECT *, lag(total) OVER (PARTITION BY member_id ORDER BY year) AS prev,
        row_number() OVER (PARTITION BY member_id ORDER BY year) AS rn FROM t)
SELECT member_id, year, CAST(total AS DOUBLE) AS total, {_flag('total')} AS is_maxed FROM w""",
                                      "t_tx")
CONTRIBUTIONS_IN_YEAR_SQL = with_typed(f"""SELECT member_id, amount, category, payment_date FROM t_tx
WHERE category IN ('ContEmployee', 'ContEmployer') AND payment_date >= {CADENCE_START} AND payment_date < {CADENCE_END}""",
                                       "t_tx")
CONTRIBUTIONS_BY_YEAR_THIRD_SQL = with_typed("""SELECT member_id, CAST(year(payment_date) AS INTEGER) AS year,
    CASE WHEN month(payment_date) <= 4 THEN '1' WHEN month(payment_date) <= 8 THEN '2' ELSE '3' END AS third,
    CAST(coalesce(sum(amount) FILTER (WHERE category = 'ContEmployee'), 0) AS DOUBLE) AS employee,
    CAST(coalesce(sum(amount) FILTER (WHERE category = 'ContEmployer'), 0) AS DOUBLE) AS employer,
    count(*) AS deposits
FROM t_tx WHERE category IN ('ContEmployee', 'ContEmployer') AND payment_date IS NOT NULL GROUP BY ALL""", "t_tx")
RUNNING_BALANCE_SQL = with_typed(f""", m AS (SELECT member_id, {month('payment_date')} AS month, sum(amount) AS net
        FROM (SELECT DISTINCT member_id, amount, category, payment_date FROM t_tx)
        WHERE payment_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT member_id, month, CAST(net AS DOUBLE) AS net_flow,
    CAST(sum(net) OVER (PARTITION BY member_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS DOUBLE) AS balance FROM m""", "t_tx")
NEGATIVE_BALANCE_MONTHS_SQL = with_typed(f""", m AS (SELECT member_id, {month('payment_date')} AS month, sum(amount) AS net
        FROM (SELECT DISTINCT member_id, amount, category, payment_date FROM t_tx)
        WHERE payment_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
    b AS (SELECT member_id, month, sum(net) OVER (PARTITION BY member_id ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM m)
SELECT member_id, month, CAST(balance AS DOUBLE) AS balance, CAST(-balance AS DOUBLE) AS shortfall
FROM b WHERE balance < 0""", "t_tx")
# The latest version of every claim: lv
_LATEST = """lv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY date_processed DESC NULLS LAST,
        received_at DESC NULLS LAST, member_id DESC NULLS LAST, dependent_id DESC NULLS LAST, claim_type DESC NULLS LAST,
        service_start DESC NULLS LAST, repriced_amount DESC NULLS LAST, patient_amount DESC NULLS LAST) AS latest
    FROM (SELECT DISTINCT * FROM t_claims)) WHERE latest = 1)"""

CLAIMS_PROCESSED_WITHIN_30_DAYS_SQL = with_typed(f"""SELECT claim_type, {month('date_received')} AS month,
    count(*) AS versions,
    CAST(count(*) FILTER (WHERE date_diff('day', CAST(date_received AS DATE), CAST(date_processed AS DATE)) <= 30)
        AS BIGINT) AS on_time,
    count(*) FILTER (WHERE date_diff('day', CAST(date_received AS DATE), CAST(date_processed AS DATE)) <= 30)
        / count(*) AS on_time_share
FROM (SELECT DISTINCT * FROM t_claims) WHERE date_received IS NOT NULL AND date_processed IS NOT NULL
GROUP BY ALL""", "t_claims")
TOP_PATIENT_SPEND_BY_YEAR_SQL = with_typed(f""", {_LATEST}, s AS (SELECT CAST(year(service_start) AS INTEGER) AS year, member_id,
        dependent_id, sum(patient_amount) AS spend, count(*) AS claims FROM lv
        WHERE service_start IS NOT NULL AND member_id IS NOT NULL GROUP BY ALL),
    r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY spend DESC, member_id ASC,
        dependent_id ASC NULLS LAST) AS rn FROM s WHERE spend IS NOT NULL)
SELECT year, member_id, dependent_id, CAST(spend AS DOUBLE) AS patient_spend, claims FROM r WHERE rn <= 10""",
                                           "t_claims")
TOP_CLAIM_TYPES_BY_AGE_SQL = with_typed(f""", {_LATEST}, p AS (SELECT DISTINCT c.claim_id, c.member_id, c.dependent_id,
        {_age('h.dependent_birth_year')} AS age, lv.claim_type
        FROM t_claims c JOIN hh h ON c.member_id = h.member_id AND c.dependent_id = h.dependent_id
        JOIN lv ON lv.claim_id = c.claim_id),
    g AS (SELECT age, claim_type, count(*) AS claims FROM p GROUP BY ALL),
    r AS (SELECT *, row_number() OVER (PARTITION BY age ORDER BY claims DESC, claim_type ASC NULLS LAST) AS rn FROM g)
SELECT age, claim_type, claims FROM r WHERE rn <= 10""", "t_claims", "hh")

# Keyed tables -----------------------------------------------------------------------------------

LOAD_MEMBER_TABLE_SQL = with_typed("SELECT * FROM member_table", "member_table")
LOAD_CLAIMS_TABLE_SQL = with_typed("SELECT * FROM claims_table", "claims_table")
LOAD_TRANSACTIONS_TABLE_SQL = with_typed("SELECT * FROM tx_table", "tx_table")
SCAN_MEMBER_TABLE_SQL = LOAD_MEMBER_TABLE_SQL
SCAN_CLAIMS_TABLE_SQL = LOAD_CLAIMS_TABLE_SQL
SCAN_TRANSACTIONS_TABLE_SQL = with_typed("SELECT member_id, category, payment_date, amount FROM tx_table", "tx_table")

_KEYS = """SELECT DISTINCT table_name, row_key FROM (
    SELECT 'member' AS table_name,
        coalesce(CAST(m.member_id AS VARCHAR), '') || '_' || coalesce(trim(d.dependent_id), '') AS row_key
    FROM (SELECT try_cast(member_id AS BIGINT) AS member_id FROM members WHERE member_id IS NOT NULL) m
    JOIN dependents d ON try_cast(d.member_id AS BIGINT) = m.member_id
    UNION ALL
    SELECT 'claims', coalesce(CAST(member_id AS VARCHAR), '') || '_' || coalesce(CAST(claim_id AS VARCHAR), '')
        || '_' || coalesce(date_processed, '') FROM claims WHERE claim_id IS NOT NULL
    UNION ALL
    SELECT 'transactions', coalesce(CAST(member_id AS VARCHAR), '') || '_' || coalesce(category, '')
        || '_' || coalesce(payment_date, '') FROM transactions WHERE member_id IS NOT NULL)"""
BUILD_ROW_KEYS_SQL = _KEYS
DECODE_ROW_KEYS_SQL = f"""SELECT table_name, row_key,
    CASE WHEN len(p) = n THEN p[1] END AS part1, CASE WHEN len(p) = n THEN p[2] END AS part2,
    CASE WHEN len(p) = n AND n = 3 THEN p[3] END AS part3
FROM (SELECT table_name, row_key, string_split(row_key, '_') AS p,
    CASE table_name WHEN 'member' THEN 2 ELSE 3 END AS n FROM ({_KEYS}))"""

_EARLY = f"(received_at IS NULL OR received_at < {CUTOFF})"
INCREMENTAL_LOAD_TRANSACTIONS_SQL = with_typed(f""", e AS (SELECT member_id, category, payment_date, max(amount) AS amount,
        CAST(count(*) - 1 AS BIGINT) AS collapsed FROM t_tx
        WHERE category IS NOT NULL AND payment_date IS NOT NULL AND {_EARLY} GROUP BY ALL),
    b AS (SELECT member_id, category, payment_date, max(amount) AS amount, CAST(count(*) - 1 AS BIGINT) AS collapsed
        FROM t_tx WHERE category IS NOT NULL AND payment_date IS NOT NULL AND NOT {_EARLY} GROUP BY ALL)
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.member_id = e.member_id AND b.category = e.category
    AND b.payment_date = e.payment_date)
UNION ALL SELECT * FROM b""", "t_tx")
INCREMENTAL_LOAD_CLAIMS_SQL = with_typed(f""", ec AS (SELECT * FROM t_claims WHERE {_EARLY}),
    lc AS (SELECT * FROM t_claims WHERE NOT {_EARLY}),
    e AS ({claims_table_over('ec')}),
    b AS ({claims_table_over('lc')})
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.member_id = e.member_id AND b.claim_id = e.claim_id
    AND b.date_processed = e.date_processed)
UNION ALL SELECT * FROM b""", "t_claims", "t_details")

LOAD_WAREHOUSE_SQL = with_typed("""SELECT target, rows_read, rows_rejected, rows_written,
    rows_read - rows_rejected - rows_written AS rows_collapsed FROM (
    SELECT 'member' AS target, (SELECT count(*) FROM hh) AS rows_read,
        (SELECT count(*) FROM hh WHERE dependent_id IS NULL) AS rows_rejected,
        (SELECT count(*) FROM member_table) AS rows_written
    UNION ALL SELECT 'claims', (SELECT count(*) FROM lines),
        (SELECT count(*) FROM lines WHERE member_id IS NULL OR date_processed IS NULL),
        (SELECT count(*) FROM claims_table)
    UNION ALL SELECT 'transactions', (SELECT count(*) FROM t_tx),
        (SELECT count(*) FROM t_tx WHERE category IS NULL OR payment_date IS NULL),
        (SELECT count(*) FROM tx_table))""", "hh", "lines", "member_table", "claims_table", "tx_table")

# Keyed-path reports -----------------------------------------------------------------------------

MONTHLY_MEMBER_VISITS_KEYED_SQL = with_typed(f"""SELECT member_id, dependent_id, {month('service_start')} AS month,
    count(*) AS visits FROM claims_table GROUP BY ALL""", "claims_table")
MONTHLY_VISITS_BY_AGE_KEYED_SQL = with_typed(f"""SELECT {_age('m.dependent_birth_year')} AS age,
    {month('c.service_start')} AS month, count(*) AS visits
FROM claims_table c JOIN member_table m ON c.member_id = m.member_id AND c.dependent_id = m.dependent_id
GROUP BY ALL""", "claims_table", "member_table")
MONTHLY_BALANCE_VS_SPEND_KEYED_SQL = with_typed(f""", kt AS (SELECT * FROM tx_table
        WHERE member_id IN (SELECT member_id FROM member_table)),
    {_flow_spend('kt', 'claims_table')}
SELECT a.member_id, a.month, CAST(a.bal AS DOUBLE) AS account_balance, CAST(s.sp AS DOUBLE) AS amount_spent
FROM a JOIN s ON a.member_id = s.member_id AND a.month = s.month""",
                                                "tx_table", "claims_table", "member_table")
TOP_PROCEDURES_BY_AGE_SQL = with_typed(f""", g AS (SELECT {_age('m.dependent_birth_year')} AS age, c.cpt_code,
        count(*) AS cases
        FROM claims_table c JOIN member_table m ON c.member_id = m.member_id AND c.dependent_id = m.dependent_id
        GROUP BY ALL),
    r AS (SELECT *, row_number() OVER (PARTITION BY age ORDER BY cases DESC, cpt_code ASC NULLS LAST) AS rn FROM g)
SELECT age, cpt_code, cases FROM r WHERE rn <= 10""", "claims_table", "member_table")
YEARLY_CONTRIBUTION_REPORT_SQL = with_typed(f""", t AS (SELECT member_id, CAST(year(payment_date) AS INTEGER) AS year,
        sum(amount) AS contribution FROM tx_table WHERE payment_date IS NOT NULL GROUP BY ALL),
    w AS (SELECT *, lag(contribution) OVER (PARTITION BY member_id ORDER BY year) AS prev,
        row_number() OVER (PARTITION BY member_id ORDER BY year) AS rn FROM t),
    p AS (SELECT DISTINCT member_id, {_age('birth_year')} AS age, state FROM member_table)
SELECT w.member_id, p.age, p.state, CAST(w.contribution AS DOUBLE) AS contribution, w.year,
    {_flag('contribution')} AS is_maxed
FROM w JOIN p ON w.member_id = p.member_id ORDER BY w.member_id, w.year""",
                                            "tx_table", "member_table")

# Report runs and text output --------------------------------------------------------------------

WRITE_CSV_SQL = MONTHLY_MEMBER_VISITS_SQL


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows"


FILE_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    _count_of(n, s) for n, s in [("monthly_member_visits", MONTHLY_MEMBER_VISITS_SQL),
                                 ("monthly_visits_by_age", MONTHLY_VISITS_BY_AGE_SQL),
                                 ("monthly_balance_vs_spend", MONTHLY_BALANCE_VS_SPEND_SQL)])
KEYED_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    _count_of(n, s.replace(" ORDER BY w.member_id, w.year", ""))
    for n, s in [("monthly_member_visits_keyed", MONTHLY_MEMBER_VISITS_KEYED_SQL),
                 ("monthly_visits_by_age_keyed", MONTHLY_VISITS_BY_AGE_KEYED_SQL),
                 ("monthly_balance_vs_spend_keyed", MONTHLY_BALANCE_VS_SPEND_KEYED_SQL),
                 ("top_procedures_by_age", TOP_PROCEDURES_BY_AGE_SQL),
                 ("yearly_contribution_report", YEARLY_CONTRIBUTION_REPORT_SQL)])

# Deposit cadence --------------------------------------------------------------------------------


def _gaps(partition: str, year_filter: str) -> str:
    return f""", d AS (SELECT * FROM deposits WHERE {year_filter}),
    g AS (SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY payment_date, category NULLS FIRST,
            amount NULLS FIRST) AS seq,
        coalesce(date_diff('day', CAST(lag(payment_date) OVER (PARTITION BY {partition} ORDER BY payment_date,
            category NULLS FIRST, amount NULLS FIRST) AS DATE), CAST(payment_date AS DATE)), 0) AS gap FROM d),
    s AS (SELECT {partition}, count(*) AS n, sum(gap) AS gap_sum, sum(gap) // count(*) AS avg FROM g GROUP BY ALL),
    sd AS (SELECT s.{partition.replace(', ', ', s.')}, s.n, s.gap_sum, s.avg,
        sqrt(sum((g.gap - s.avg) * (g.gap - s.avg)) // s.n) AS std
        FROM g JOIN s USING ({partition})
        GROUP BY s.{partition.replace(', ', ', s.')}, s.n, s.gap_sum, s.avg)"""


_YEAR_2013 = f"payment_date >= {CADENCE_START} AND payment_date < {CADENCE_END}"


def _cadence(body: str, partition: str = "member_id", year_filter: str = _YEAR_2013, *extra: str) -> str:
    sql = with_typed(_gaps(partition, year_filter) + "\n" + body, "deposits", *extra)
    return sql


DEPOSIT_GAPS_SQL = _cadence("""SELECT member_id, CAST(seq AS INTEGER) AS seq, payment_date, category, amount,
    CAST(gap AS INTEGER) AS gap_days FROM g""")
MEAN_GAP_SQL = _cadence("""SELECT member_id, n AS deposits, CAST(gap_sum AS BIGINT) AS gap_sum,
    CAST(avg AS INTEGER) AS avg_gap_days FROM s""")
GAP_STD_DEV_SQL = _cadence("SELECT member_id, CAST(avg AS INTEGER) AS avg_gap_days, std AS std_dev FROM sd")
DEPOSIT_FLAG_SQL = _cadence("""SELECT g.member_id, CAST(g.seq AS INTEGER) AS seq, CAST(g.gap AS INTEGER) AS gap_days,
    sd.std AS std_dev, CASE WHEN g.gap <= sd.std THEN 'Y' ELSE 'N' END AS deposit
FROM g JOIN sd ON g.member_id = sd.member_id""")
DEPOSIT_HISTORY_PAGES_SQL = _cadence("""SELECT member_id, CAST((seq - 1) // 1000 AS INTEGER) AS page,
    CAST(min(seq) AS INTEGER) AS first_seq, CAST(count(*) AS INTEGER) AS count,
    list(struct_pack(seq := CAST(seq AS INTEGER), payment_date := payment_date, category := category,
        amount := amount, gap_days := CAST(gap AS INTEGER)) ORDER BY seq) AS deposits
FROM g GROUP BY member_id, (seq - 1) // 1000""")
DEPENDENT_COUNT_SQL = with_typed("""SELECT member_id, CAST(count(*) - 1 AS BIGINT) AS num_dependents
FROM t_dependents GROUP BY member_id""", "t_dependents")
_PROFILE = f"""SELECT m.member_id, {_age('m.birth_year')} AS age, m.gender, m.state,
        CAST(date_sub('month', m.effective_date, {AS_OF_TS}) AS BIGINT) AS tenure_months, c.num_dependents
    FROM (SELECT DISTINCT * FROM t_members) m
    JOIN (SELECT member_id, CAST(count(*) - 1 AS BIGINT) AS num_dependents FROM t_dependents GROUP BY member_id) c
    ON m.member_id = c.member_id"""
MEMBER_PROFILE_SQL = with_typed(_PROFILE, "t_members", "t_dependents")
_FEATURES = """SELECT g.member_id, p.age, p.gender, p.state, p.tenure_months, p.num_dependents, g.amount,
    CAST(g.gap AS INTEGER) AS gap_days, CAST(sd.avg AS INTEGER) AS avg_gap_days, sd.std AS std_dev,
    CASE WHEN g.gap <= sd.std THEN 'Y' ELSE 'N' END AS deposit
FROM g JOIN sd ON g.member_id = sd.member_id JOIN p ON g.member_id = p.member_id"""
DEPOSIT_CADENCE_FEATURES_SQL = _cadence(f", p AS ({_PROFILE})\n" + _FEATURES, "member_id", _YEAR_2013,
                                        "t_members", "t_dependents")
DEPOSIT_CADENCE_ALL_YEARS_SQL = _cadence(
    f", p AS ({_PROFILE})\n" + _FEATURES.replace("SELECT g.member_id", "SELECT g.year, g.member_id").replace(
        "JOIN sd ON g.member_id = sd.member_id", "JOIN sd ON g.member_id = sd.member_id AND g.year = sd.year"),
    "member_id, year", "TRUE", "t_members", "t_dependents")
WRITE_FEATURES_BY_MEMBER_SQL = (DEPOSIT_CADENCE_FEATURES_SQL.replace(_FEATURES, "")
                                + "SELECT member_id, count(*) AS rows FROM g JOIN sd USING (member_id) "
                                  "JOIN p USING (member_id) GROUP BY member_id")

# Streaming jobs: once every row has arrived they equal their batch counterparts -------------------

STREAM_MONTHLY_NET_FLOW_SQL = MONTHLY_NET_FLOW_SQL
STREAM_MEMBER_VISITS_SQL = MONTHLY_MEMBER_VISITS_SQL
STREAM_CLAIMS_UPSERT_SQL = LATEST_CLAIM_VERSIONS_SQL
STREAM_DEPOSIT_GAPS_SQL = DEPOSIT_GAPS_SQL
STREAM_TRANSACTIONS_QUARANTINE_SQL = f"""SELECT member_id, raw_amount, raw_date, category, received_at,
    CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason FROM (
    SELECT member_id, amount AS raw_amount, payment_date AS raw_date, {txt('category')} AS category,
        CAST(received_at AS TIMESTAMP) AS received_at,
        CASE WHEN member_id IS NULL THEN 'null_member' WHEN {money('amount')} IS NULL THEN 'bad_amount'
             WHEN {ts('payment_date')} IS NULL THEN 'bad_date' WHEN {txt('category')} IS NULL THEN 'null_category'
        END AS reason
    FROM transactions)"""

# Keyed tables from raw loader lines ---------------------------------------------------------------

_ROUTED = f"""SELECT f, len(f) AS n FROM (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM feed_lines WHERE {_NOT_HEADER})"""


def _f(i: int) -> str:
    return f"f[{i}]"


LOAD_WAREHOUSE_FROM_LINES_SQL = f"""WITH r AS ({_ROUTED}),
hh AS (SELECT try_cast({_f(1)} AS BIGINT) AS member_id, {txt(_f(2))} AS state, {txt(_f(3))} AS zip,
        {txt(_f(4))} AS gender, try_cast({_f(5)} AS INTEGER) AS birth_year, {ts(_f(6))} AS effective_date,
        {pid(_f(7))} AS dependent_id, {txt(_f(8))} AS relationship, try_cast({_f(9)} AS INTEGER) AS dependent_birth_year,
        {txt(_f(10))} AS dependent_gender, {txt(_f(11))} AS dependent_state, {txt(_f(12))} AS dependent_zip
    FROM r WHERE n = 12),
cl AS (SELECT try_cast({_f(1)} AS BIGINT) AS claim_id, try_cast({_f(2)} AS BIGINT) AS member_id,
        {ts(_f(6))} AS date_processed FROM r WHERE n = 11),
tx AS (SELECT try_cast({_f(1)} AS BIGINT) AS member_id, {txt(_f(3))} AS category, {ts(_f(4))} AS payment_date
    FROM r WHERE n = 4)
SELECT 'member' AS target, count(*) AS rows_read,
    count(*) FILTER (WHERE member_id IS NULL OR dependent_id IS NULL) AS rows_rejected,
    (SELECT count(*) FROM (SELECT DISTINCT member_id, dependent_id FROM hh
        WHERE member_id IS NOT NULL AND dependent_id IS NOT NULL)) AS rows_written,
    count(*) FILTER (WHERE member_id IS NOT NULL AND dependent_id IS NOT NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT member_id, dependent_id FROM hh
            WHERE member_id IS NOT NULL AND dependent_id IS NOT NULL)) AS rows_collapsed FROM hh
UNION ALL
SELECT 'claims', count(*), count(*) FILTER (WHERE member_id IS NULL OR claim_id IS NULL OR date_processed IS NULL),
    (SELECT count(*) FROM (SELECT DISTINCT member_id, claim_id, date_processed FROM cl
        WHERE member_id IS NOT NULL AND claim_id IS NOT NULL AND date_processed IS NOT NULL)),
    count(*) FILTER (WHERE member_id IS NOT NULL AND claim_id IS NOT NULL AND date_processed IS NOT NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT member_id, claim_id, date_processed FROM cl
            WHERE member_id IS NOT NULL AND claim_id IS NOT NULL AND date_processed IS NOT NULL)) FROM cl
UNION ALL
SELECT 'transactions', count(*), count(*) FILTER (WHERE member_id IS NULL OR category IS NULL OR payment_date IS NULL),
    (SELECT count(*) FROM (SELECT DISTINCT member_id, category, payment_date FROM tx
        WHERE member_id IS NOT NULL AND category IS NOT NULL AND payment_date IS NOT NULL)),
    count(*) FILTER (WHERE member_id IS NOT NULL AND category IS NOT NULL AND payment_date IS NOT NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT member_id, category, payment_date FROM tx
            WHERE member_id IS NOT NULL AND category IS NOT NULL AND payment_date IS NOT NULL)) FROM tx"""

# Statements, episodes and corrections -------------------------------------------------------------

LATEST = """latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY date_processed DESC NULLS LAST,
        received_at DESC NULLS LAST, member_id DESC NULLS LAST, dependent_id DESC NULLS LAST, claim_type DESC NULLS LAST,
        service_start DESC NULLS LAST, repriced_amount DESC NULLS LAST, patient_amount DESC NULLS LAST) AS rn FROM t_claims) WHERE rn = 1)"""

YEARLY_ACCOUNT_STATEMENT_SQL = with_typed(f""", {LATEST},
    moves AS (SELECT DISTINCT member_id, amount, category, payment_date FROM t_tx
        WHERE member_id IS NOT NULL AND amount IS NOT NULL AND year(payment_date) <= 2014),
    years AS (SELECT member_id, unnest(range(min(year(payment_date)), 2015)) AS year FROM moves GROUP BY member_id),
    booked AS (SELECT y.member_id, y.year,
        coalesce(sum(amount) FILTER (WHERE category = 'ContEmployee'), 0) AS employee,
        coalesce(sum(amount) FILTER (WHERE category = 'ContEmployer'), 0) AS employer,
        coalesce(sum(amount) FILTER (WHERE category = 'DistNormal'), 0) AS withdrawals,
        coalesce(sum(amount) FILTER (WHERE category = 'Interest'), 0) AS interest,
        coalesce(sum(amount) FILTER (WHERE category = 'Fee'), 0) AS fees,
        coalesce(sum(amount) FILTER (WHERE category IS NULL OR category NOT IN ('ContEmployee', 'ContEmployer', 'DistNormal', 'Interest', 'Fee')), 0) AS other
        FROM years y LEFT JOIN moves m ON m.member_id = y.member_id AND year(m.payment_date) = y.year GROUP BY ALL)
SELECT CAST(member_id AS BIGINT) AS member_id, CAST(year AS INTEGER) AS year,
    coalesce((SELECT sum(amount) FROM moves m WHERE m.member_id = b.member_id AND year(m.payment_date) < b.year), 0) AS opening_balance,
    employee, employer, withdrawals, interest, fees, other,
    (SELECT sum(amount) FROM moves m WHERE m.member_id = b.member_id AND year(m.payment_date) <= b.year) AS closing_balance,
    coalesce((SELECT sum(patient_amount) FROM latest l WHERE l.member_id = b.member_id AND year(l.service_start) = b.year), 0) AS expenses
FROM booked b""", "t_tx", "t_claims")

CARE_EPISODES_SQL = with_typed(f""", {LATEST},
    ends AS (SELECT claim_id, max(service_end) AS service_end FROM t_claims GROUP BY claim_id),
    spans AS (SELECT l.*, CAST(l.service_start AS DATE) AS a, greatest(CAST(l.service_start AS DATE), CAST(e.service_end AS DATE)) AS b
        FROM latest l JOIN ends e ON l.claim_id = e.claim_id
        WHERE member_id IS NOT NULL AND dependent_id IS NOT NULL AND service_start IS NOT NULL),
    marked AS (SELECT *, a > max(b) OVER (PARTITION BY member_id, dependent_id ORDER BY a, claim_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 30 AS opens FROM spans),
    numbered AS (SELECT *, 1 + count(*) FILTER (WHERE opens) OVER (PARTITION BY member_id, dependent_id ORDER BY a, claim_id ROWS UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT member_id, dependent_id, CAST(episode AS INTEGER) AS episode, min(a) AS first_day, max(b) AS last_day, count(*) AS claims, sum(patient_amount) AS patient_amount
FROM numbered GROUP BY member_id, dependent_id, episode""", "t_claims")


def _received(table: str, before: str) -> str:
    return f"(SELECT * FROM {table} WHERE received_at IS NULL OR received_at < TIMESTAMP '{before}')"


REPORT_CORRECTIONS_SQL = with_typed(f""",
    old AS (WITH {_flow_spend(_received('t_tx', '2014-07-01'), _received('t_claims', '2014-07-01'))}
        SELECT a.member_id, a.month, bal, sp FROM a JOIN s ON a.member_id = s.member_id AND a.month = s.month),
    new AS (WITH {_flow_spend(_received('t_tx', '2015-01-01'), _received('t_claims', '2015-01-01'))}
        SELECT a.member_id, a.month, bal, sp FROM a JOIN s ON a.member_id = s.member_id AND a.month = s.month)
SELECT n.member_id, n.month, CASE WHEN o.member_id IS NULL THEN 'added' ELSE 'corrected' END AS change,
    CAST(n.bal AS DOUBLE) AS account_balance, CAST(n.sp AS DOUBLE) AS amount_spent,
    CAST(o.bal AS DOUBLE) AS old_account_balance, CAST(o.sp AS DOUBLE) AS old_amount_spent
FROM new n LEFT JOIN old o ON n.member_id = o.member_id AND n.month = o.month
WHERE o.member_id IS NULL OR n.bal IS DISTINCT FROM o.bal OR n.sp IS DISTINCT FROM o.sp""", "t_tx", "t_claims")


def _deliveries(target: str, rows: str, keys: str, order: str, amount: str, valid: str) -> str:
    """Per delivery of ``rows`` (with weight n): counts and the table's state, from each key's change of amount."""
    return f"""SELECT '{target}' AS target, CAST(d.delivery AS INTEGER) AS delivery, d.rows_read, d.rows_rejected,
        coalesce(k.added, 0) AS rows_added, coalesce(k.replaced, 0) AS rows_replaced,
        CAST(sum(coalesce(k.added, 0)) OVER (ORDER BY d.delivery) AS BIGINT) AS rows_stored,
        sum(coalesce(k.change, 0)) OVER (ORDER BY d.delivery) AS amount_stored
    FROM (SELECT delivery, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_read,
            CAST(coalesce(sum(n) FILTER (WHERE NOT ({valid})), 0) AS BIGINT) AS rows_rejected FROM {rows} GROUP BY delivery) d
    LEFT JOIN (SELECT delivery, count(*) FILTER (WHERE earlier = 0) AS added, count(*) FILTER (WHERE earlier > 0) AS replaced, sum(amount - before) AS change
        FROM (SELECT delivery, coalesce({amount}, 0) AS amount, row_number() OVER (PARTITION BY {keys} ORDER BY delivery) - 1 AS earlier,
                coalesce(lag({amount}) OVER (PARTITION BY {keys} ORDER BY delivery), 0) AS before
            FROM (SELECT *, row_number() OVER (PARTITION BY delivery, {keys} ORDER BY {order}) AS rn FROM {rows} WHERE n > 0 AND {valid}) WHERE rn = 1)
        GROUP BY delivery) k ON d.delivery = k.delivery"""


LOAD_DELIVERIES_SQL = with_typed(f""",
    code_of AS (SELECT claim_id, max(cpt_code) AS cpt_code, count(*) AS n FROM t_details GROUP BY claim_id),
    c AS (SELECT t_claims.*, coalesce(year(received_at), 0) AS delivery, cpt_code, coalesce(n, 0) AS n
        FROM t_claims LEFT JOIN code_of ON t_claims.claim_id = code_of.claim_id WHERE t_claims.claim_id IS NOT NULL),
    t AS (SELECT *, coalesce(year(received_at), 0) AS delivery, 1 AS n FROM t_tx WHERE member_id IS NOT NULL)
{_deliveries('claims', 'c', 'member_id, claim_id, date_processed', """cpt_code DESC NULLS LAST, dependent_id DESC NULLS LAST,
    claim_type DESC NULLS LAST, date_received DESC NULLS LAST, service_start DESC NULLS LAST, service_end DESC NULLS LAST,
    repriced_amount DESC NULLS LAST, patient_amount DESC NULLS LAST""", 'patient_amount', 'member_id IS NOT NULL AND date_processed IS NOT NULL')}
UNION ALL {_deliveries('transactions', 't', 'member_id, category, payment_date', 'amount DESC NULLS LAST', 'amount',
                       'category IS NOT NULL AND payment_date IS NOT NULL')}""", "t_claims", "t_details", "t_tx")
