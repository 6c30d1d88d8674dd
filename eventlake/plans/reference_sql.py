"""Reference SQL for the jobs' results, written for DuckDB over the input tables.

Each constant states what one job returns, in plain SQL over the input
tables registered as views under their own names (``event_log``,
``landed_account``, ...).  The tests run the Spark job and the SQL over the
same small tables and compare the rows.  The SQL is written from the rules
the jobs follow, not from the Spark code: it is a second, independent
statement of the same result.
"""

from __future__ import annotations

# --- reading rules, as SQL expressions over a column --------------------------------


def event_date(ts: str) -> str:
    """Valid yyyy-MM-dd at the start of the time text, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({ts}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({ts}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def instant(ts: str) -> str:
    """ISO time text as a UTC instant; zoneless text is UTC; anything else NULL."""
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
    zone = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
    return (
        f"(CASE WHEN regexp_matches({ts}, '{iso}') THEN try_cast("
        f"CASE WHEN regexp_matches({ts}, '{zone}') THEN {ts} ELSE {ts} || 'Z' END AS TIMESTAMPTZ) END)"
    )


def _stripped(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def int_of(x: str) -> str:
    s = _stripped(x)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN try_cast({s} AS INTEGER) END)"


def bigint_of(x: str) -> str:
    s = _stripped(x)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN try_cast({s} AS BIGINT) END)"


def amount_of(x: str) -> str:
    s = _stripped(x)
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return f"(CASE WHEN regexp_matches({s}, '{pattern}') THEN try_cast({s} AS DECIMAL(10,2)) END)"


ACCOUNT_TYPES = "('account-open', 'account-close', 'status-change')"
PAYMENT_TYPES = "('payment-to', 'payment-from')"

# Every raw row typed both ways, with its event date and hour.
TYPED = f"""
typed AS (
  SELECT event_id, timestamp AS ts_text, {instant('timestamp')} AS timestamp, domain, event_type,
         {int_of('data.id')} AS account_data_id, data.id AS data_id_text,
         data.old_status AS data_old_status, data.new_status AS data_new_status, data.reason AS data_reason,
         data."to" AS data_to, data."from" AS data_from, {amount_of('data.amount')} AS data_amount,
         {event_date('timestamp')} AS event_date,
         received_at
  FROM event_log
)"""

ACCOUNT_ROWS = f"""
account_rows AS (
  SELECT event_id, timestamp, domain, event_type, account_data_id AS data_id, data_old_status,
         data_new_status, data_reason, event_date, received_at
  FROM typed WHERE domain = 'account' AND event_type IN {ACCOUNT_TYPES}
)"""

PAYMENT_ROWS = f"""
payment_rows AS (
  SELECT event_id, timestamp, domain, event_type, data_id_text AS data_id, data_to, data_from, data_amount,
         event_date, received_at
  FROM typed WHERE domain = 'transaction' AND event_type IN {PAYMENT_TYPES}
)"""

ACCOUNT_ORDER = (
    "timestamp DESC NULLS LAST, domain DESC NULLS LAST, data_id DESC NULLS LAST, "
    "data_old_status DESC NULLS LAST, data_new_status DESC NULLS LAST, data_reason DESC NULLS LAST"
)
PAYMENT_ORDER = (
    "timestamp DESC NULLS LAST, domain DESC NULLS LAST, data_id DESC NULLS LAST, "
    "data_to DESC NULLS LAST, data_from DESC NULLS LAST, data_amount DESC NULLS LAST"
)

ACCOUNT_TABLE = f"""
account_table AS (
  SELECT event_id, timestamp, domain, event_type, data_id, data_old_status, data_new_status, data_reason,
         year(event_date)::INT AS year, month(event_date)::INT AS month, day(event_date)::INT AS day
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type, event_date, event_id ORDER BY {ACCOUNT_ORDER}) AS rn
    FROM account_rows WHERE event_date IS NOT NULL
  ) WHERE rn = 1
)"""

PAYMENT_TABLE = f"""
payment_table AS (
  SELECT event_id, timestamp, domain, event_type, data_id, data_to, data_from, data_amount,
         year(event_date)::INT AS year, month(event_date)::INT AS month, day(event_date)::INT AS day
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type, event_date, event_id ORDER BY {PAYMENT_ORDER}) AS rn
    FROM payment_rows WHERE event_date IS NOT NULL
  ) WHERE rn = 1
)"""

REGISTERED = """
registered AS (SELECT DISTINCT domain, event_type FROM event_kinds)"""

LOADABLE = f"""
loadable AS (
  SELECT t.* FROM typed t JOIN registered r ON t.domain = r.domain AND t.event_type = r.event_type
  WHERE t.event_date IS NOT NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# --- row operators ----------------------------------------------------------------------

FILTER_EVENT_TYPE = "SELECT * FROM event_log WHERE domain = 'transaction' AND event_type = 'payment-from'"

FILTER_EVENT_DATE = f"SELECT * FROM event_log WHERE {event_date('timestamp')} = DATE '2024-03-29'"

FLATTEN_STRUCTS = """
SELECT event_id, timestamp, domain, event_type, received_at,
       data.id AS data_id, data.old_status AS data_old_status, data.new_status AS data_new_status,
       data.reason AS data_reason, data."to" AS data_to, data."from" AS data_from, data.amount AS data_amount,
       data.meta.channel AS data_meta_channel, data.meta.geo.country AS data_meta_geo_country,
       data.meta.geo.region AS data_meta_geo_region
FROM event_log"""

CONFORM_SCHEMA = (
    _with(TYPED)
    + """
SELECT event_id, timestamp, domain, event_type, account_data_id AS data_id, data_old_status, data_new_status,
       data_reason
FROM typed"""
)

ACCOUNT_EVENTS = CONFORM_SCHEMA + " WHERE domain = 'account'"

TRANSACTION_EVENTS = (
    _with(TYPED)
    + """
SELECT event_id, timestamp, domain, event_type, data_id_text AS data_id, data_to, data_from, data_amount
FROM typed WHERE domain = 'transaction'"""
)

LATEST_VERSION = (
    _with(TYPED)
    + f"""
SELECT event_id, timestamp, domain, event_type, data_id, data_old_status, data_new_status, data_reason FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {ACCOUNT_ORDER.replace('domain DESC NULLS LAST', 'domain DESC NULLS LAST, event_type DESC NULLS LAST')}) AS rn
  FROM (SELECT event_id, timestamp, domain, event_type, account_data_id AS data_id, data_old_status,
               data_new_status, data_reason FROM typed WHERE domain = 'account')
) WHERE rn = 1"""
)

DISTINCT_EVENT_DATES = f"SELECT DISTINCT {event_date('timestamp')} AS event_date FROM event_log"

DATE_PARTITION_KEYS = f"""
SELECT event_date, strftime(event_date, '%Y/%m/%d/') AS date_path, year(event_date)::INT AS year,
       month(event_date)::INT AS month, day(event_date)::INT AS day
FROM (SELECT DISTINCT {event_date('timestamp')} AS event_date FROM event_log) WHERE event_date IS NOT NULL"""

# --- loads ------------------------------------------------------------------------------

LOAD_DAY = (
    _with(TYPED, PAYMENT_ROWS, PAYMENT_TABLE)
    + " SELECT * FROM payment_table WHERE event_type = 'payment-to' AND year = 2024 AND month = 3 AND day = 29"
)

BACKFILL_EVENT_TYPE = (
    _with(TYPED, ACCOUNT_ROWS, ACCOUNT_TABLE) + " SELECT * FROM account_table WHERE event_type = 'status-change'"
)

BACKFILL_DOMAIN = _with(TYPED, PAYMENT_ROWS, PAYMENT_TABLE) + " SELECT * FROM payment_table"

BACKFILL_ALL = (
    _with(TYPED, ACCOUNT_ROWS, ACCOUNT_TABLE, PAYMENT_ROWS, PAYMENT_TABLE)
    + """
SELECT 'account' AS domain, event_type, year, month, day, count(*) AS rows FROM account_table
GROUP BY event_type, year, month, day
UNION ALL
SELECT 'transaction', event_type, year, month, day, count(*) FROM payment_table
GROUP BY event_type, year, month, day"""
)

BACKFILL_HOURLY = (
    _with(TYPED)
    + f"""
SELECT event_id, timestamp, domain, event_type, data_id, data_to, data_from, data_amount,
       year(event_date)::INT AS year, month(event_date)::INT AS month, day(event_date)::INT AS day, hour
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date, hour, event_id ORDER BY {PAYMENT_ORDER}) AS rn FROM (
    SELECT event_id, timestamp, domain, event_type, data_id_text AS data_id, data_to, data_from, data_amount,
           event_date, CASE WHEN regexp_matches(ts_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}')
                            AND try_cast(substr(ts_text, 12, 2) AS INT) <= 23
                       THEN try_cast(substr(ts_text, 12, 2) AS INT) END AS hour
    FROM typed WHERE domain = 'transaction' AND event_type = 'payment-to'
  ) WHERE event_date IS NOT NULL AND hour IS NOT NULL
) WHERE rn = 1"""
)

LOAD_DATE_ALL_TYPES = (
    _with(TYPED)
    + """,
day_rows AS (
  SELECT domain, event_type, count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS rows
  FROM typed WHERE event_date = DATE '2024-03-29' GROUP BY domain, event_type
)
SELECT k.domain, k.event_type, coalesce(d.rows, 0) AS rows
FROM event_kinds k LEFT JOIN day_rows d ON k.domain = d.domain AND k.event_type = d.event_type"""
)

# --- audits ----------------------------------------------------------------------------

SLICE_COUNTS = (
    _with(TYPED, REGISTERED, LOADABLE)
    + """
SELECT domain, event_type, event_date, count(*) AS rows_in,
       count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS rows_out
FROM loadable GROUP BY domain, event_type, event_date"""
)

LOAD_RECONCILIATION = (
    _with(TYPED, REGISTERED)
    + """,
classed AS (
  SELECT t.*, CASE WHEN r.domain IS NULL THEN 'rejected'
                   WHEN t.event_date IS NULL THEN 'no_event_date' ELSE 'kept' END AS cls
  FROM typed t LEFT JOIN registered r ON t.domain = r.domain AND t.event_type = r.event_type
),
kept AS (
  SELECT domain, count(*) AS n,
         count(DISTINCT (event_type, event_date, event_id)) FILTER (WHERE event_id IS NOT NULL)
         + count(DISTINCT (event_type, event_date)) FILTER (WHERE event_id IS NULL) AS written
  FROM classed WHERE cls = 'kept' GROUP BY domain
)
SELECT 'read' AS measure, count(*) AS rows FROM event_log
UNION ALL SELECT 'rejected', count(*) FROM classed WHERE cls = 'rejected'
UNION ALL SELECT 'no_event_date', count(*) FROM classed WHERE cls = 'no_event_date'
UNION ALL SELECT 'written_account', coalesce(sum(written), 0) FROM kept WHERE domain = 'account'
UNION ALL SELECT 'written_transaction', coalesce(sum(written), 0) FROM kept WHERE domain = 'transaction'
UNION ALL SELECT 'dropped_versions', coalesce(sum(n - written), 0) FROM kept"""
)

LATE_ARRIVALS = (
    _with(TYPED)
    + """
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE received_at >= (event_date + 1)::TIMESTAMP AT TIME ZONE 'UTC') AS late_rows,
       max(CASE WHEN received_at >= (event_date + 1)::TIMESTAMP AT TIME ZONE 'UTC'
                THEN floor(epoch_us(received_at) / 1e6 - epoch_us((event_date + 1)::TIMESTAMP) / 1e6)::BIGINT END)
         AS max_delay_seconds
FROM typed WHERE event_date IS NOT NULL GROUP BY event_date"""
)

SLICES_TOUCHED_SINCE = (
    _with(TYPED, REGISTERED, LOADABLE)
    + """
SELECT domain, event_type, event_date,
       count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2024-04-10 00:00:00+00') AS new_rows,
       bool_or(received_at < TIMESTAMPTZ '2024-04-10 00:00:00+00') AS had_earlier
FROM loadable GROUP BY domain, event_type, event_date
HAVING count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2024-04-10 00:00:00+00') > 0"""
)

VERSION_REPORT = f"""
SELECT event_id, count(*) AS rows,
       count(DISTINCT (event_id, timestamp, domain, event_type, data)) AS distinct_rows,
       min({instant('timestamp')}) AS first_timestamp, max({instant('timestamp')}) AS last_timestamp,
       count(DISTINCT (domain, event_type, {event_date('timestamp')})) AS slices
FROM event_log WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

EXACT_DUPLICATE_ROWS = """
SELECT event_id, timestamp, domain, event_type, data, count(*) AS copies, count(DISTINCT received_at) AS deliveries
FROM event_log GROUP BY ALL HAVING count(*) >= 2"""

TIED_VERSIONS = (
    _with(TYPED, REGISTERED, LOADABLE)
    + """,
rows AS (
  SELECT DISTINCT domain, event_type, event_date, event_id, timestamp,
         CASE WHEN domain = 'account' THEN account_data_id::VARCHAR ELSE data_id_text END AS p_id,
         CASE WHEN domain = 'account' THEN data_old_status END AS p_old,
         CASE WHEN domain = 'account' THEN data_new_status END AS p_new,
         CASE WHEN domain = 'account' THEN data_reason END AS p_reason,
         CASE WHEN domain = 'transaction' THEN data_to END AS p_to,
         CASE WHEN domain = 'transaction' THEN data_from END AS p_from,
         CASE WHEN domain = 'transaction' THEN data_amount END AS p_amount
  FROM loadable WHERE event_id IS NOT NULL AND timestamp IS NOT NULL
),
top AS (SELECT domain, event_type, event_date, event_id, max(timestamp) AS ts FROM rows GROUP BY ALL)
SELECT r.domain, r.event_type, r.event_date, r.event_id, count(*) AS tied_rows
FROM rows r JOIN top t USING (domain, event_type, event_date, event_id)
WHERE r.timestamp = t.ts GROUP BY r.domain, r.event_type, r.event_date, r.event_id HAVING count(*) >= 2"""
)

CROSS_SLICE_EVENT_IDS = (
    _with(TYPED, REGISTERED, LOADABLE)
    + """
SELECT domain, event_id, count(DISTINCT (event_type, event_date)) AS slices,
       count(DISTINCT event_type) AS event_types, count(DISTINCT event_date) AS dates
FROM loadable WHERE event_id IS NOT NULL GROUP BY domain, event_id
HAVING count(DISTINCT (event_type, event_date)) >= 2"""
)

ORPHAN_LANDED_SLICES = (
    _with(TYPED, REGISTERED, LOADABLE)
    + """,
landed AS (
  SELECT 'account' AS domain, event_type, year, month, day, count(*) AS landed_rows FROM landed_account GROUP BY ALL
  UNION ALL
  SELECT 'transaction', event_type, year, month, day, count(*) FROM landed_transaction GROUP BY ALL
)
SELECT * FROM landed l WHERE NOT EXISTS (
  SELECT 1 FROM loadable g WHERE g.domain = l.domain AND g.event_type = l.event_type
    AND year(g.event_date) = l.year AND month(g.event_date) = l.month AND day(g.event_date) = l.day)"""
)

STORE_DRIFT = (
    _with(TYPED, ACCOUNT_ROWS, ACCOUNT_TABLE)
    + """,
slices AS (SELECT DISTINCT event_type, year, month, day FROM landed_account),
fresh AS (SELECT f.* FROM account_table f JOIN slices s USING (event_type, year, month, day)
          WHERE f.event_id IS NOT NULL),
landed AS (SELECT * FROM landed_account WHERE event_id IS NOT NULL),
keys AS (SELECT event_type, year, month, day, event_id FROM fresh
         UNION SELECT event_type, year, month, day, event_id FROM landed)
SELECT k.event_type, k.year, k.month, k.day, k.event_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM fresh f WHERE f.event_type = k.event_type AND f.year = k.year
                        AND f.month = k.month AND f.day = k.day AND f.event_id = k.event_id) THEN 'only_landed'
       WHEN NOT EXISTS (SELECT 1 FROM landed l WHERE l.event_type = k.event_type AND l.year = k.year
                        AND l.month = k.month AND l.day = k.day AND l.event_id = k.event_id) THEN 'only_fresh'
       WHEN EXISTS (SELECT 1 FROM landed l JOIN fresh f USING (event_type, year, month, day, event_id)
                    WHERE l.event_type = k.event_type AND l.year = k.year AND l.month = k.month
                      AND l.day = k.day AND l.event_id = k.event_id
                      AND (l.timestamp IS DISTINCT FROM f.timestamp OR l.domain IS DISTINCT FROM f.domain
                        OR l.data_id IS DISTINCT FROM f.data_id
                        OR l.data_old_status IS DISTINCT FROM f.data_old_status
                        OR l.data_new_status IS DISTINCT FROM f.data_new_status
                        OR l.data_reason IS DISTINCT FROM f.data_reason)) THEN 'changed' END AS change
FROM keys k WHERE change IS NOT NULL"""
)

QUARANTINE_INVALID_EVENTS = f"""
SELECT event_id, timestamp, domain, event_type, received_at, reason FROM (
  SELECT e.*, CASE
    WHEN domain IS NULL THEN 'missing_domain'
    WHEN domain NOT IN (SELECT domain FROM event_kinds) THEN 'unknown_domain'
    WHEN event_type IS NULL THEN 'missing_event_type'
    WHEN NOT EXISTS (SELECT 1 FROM event_kinds k WHERE k.domain = e.domain AND k.event_type = e.event_type)
      THEN 'type_not_in_domain'
    WHEN {event_date('timestamp')} IS NULL THEN 'no_event_date' END AS reason
  FROM event_log e
) WHERE reason IS NOT NULL"""

CAST_FAILURE_REPORT = f"""
SELECT 'account' AS domain, 'timestamp' AS column_name, count(timestamp) AS present,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND {instant('timestamp')} IS NULL) AS failures
FROM event_log WHERE domain = 'account'
UNION ALL
SELECT 'account', 'data_id', count(data.id), count(*) FILTER (WHERE data.id IS NOT NULL AND {int_of('data.id')} IS NULL)
FROM event_log WHERE domain = 'account'
UNION ALL
SELECT 'transaction', 'timestamp', count(timestamp),
       count(*) FILTER (WHERE timestamp IS NOT NULL AND {instant('timestamp')} IS NULL)
FROM event_log WHERE domain = 'transaction'
UNION ALL
SELECT 'transaction', 'data_amount', count(data.amount),
       count(*) FILTER (WHERE data.amount IS NOT NULL AND {amount_of('data.amount')} IS NULL)
FROM event_log WHERE domain = 'transaction'"""

_PLAIN = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

TIMESTAMP_QUALITY_REPORT = f"""
SELECT form, count(*) AS rows, count(*) FILTER (WHERE shifted) AS date_shifted FROM (
  SELECT CASE WHEN timestamp IS NULL THEN 'null'
              WHEN {instant('timestamp')} IS NULL THEN 'invalid'
              WHEN regexp_matches(timestamp, '^{_PLAIN}$') THEN 'plain'
              WHEN regexp_matches(timestamp, '^{_PLAIN}\\.[0-9]{{1,6}}$') THEN 'fraction'
              WHEN regexp_matches(timestamp, '^{_PLAIN}Z$') THEN 'utc'
              WHEN regexp_matches(timestamp, '^{_PLAIN}[+-][0-9]{{2}}:[0-9]{{2}}$') THEN 'offset'
              ELSE 'invalid' END AS form,
         coalesce(CAST(timezone('UTC', {instant('timestamp')}) AS DATE) <> {event_date('timestamp')}, false) AS shifted
  FROM event_log
) GROUP BY form"""

DOMAIN_TYPE_MISMATCHES = f"""
WITH pairs AS (
  SELECT domain, event_type, count(*) AS rows FROM event_log GROUP BY domain, event_type
)
SELECT p.domain, p.event_type, p.rows, k.domain AS normalised_domain, k.event_type AS normalised_event_type
FROM pairs p
LEFT JOIN event_kinds k
  ON replace(lower({_stripped('p.domain')}), '_', '-') = k.domain
 AND replace(lower({_stripped('p.event_type')}), '_', '-') = k.event_type
WHERE NOT EXISTS (SELECT 1 FROM event_kinds r WHERE r.domain = p.domain AND r.event_type = p.event_type)"""

_PROFILE_COLUMNS = (
    ("event_id", "event_id"),
    ("timestamp", "timestamp"),
    ("domain", "domain"),
    ("event_type", "event_type"),
    ("data_id", "data.id"),
    ("data_old_status", "data.old_status"),
    ("data_new_status", "data.new_status"),
    ("data_reason", "data.reason"),
    ("data_to", 'data."to"'),
    ("data_from", 'data."from"'),
    ("data_amount", "data.amount"),
    ("data_meta_channel", "data.meta.channel"),
    ("data_meta_geo_country", "data.meta.geo.country"),
    ("data_meta_geo_region", "data.meta.geo.region"),
)

EVENT_LOG_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) - count({expr}) AS nulls, count(DISTINCT {expr}) AS distinct_values, "
    f"min(length({expr}))::INT AS min_length, max(length({expr}))::INT AS max_length FROM event_log"
    for name, expr in _PROFILE_COLUMNS
)

# --- analytics --------------------------------------------------------------------------

DAILY_PAYMENT_TOTALS = (
    _with(TYPED, PAYMENT_ROWS, PAYMENT_TABLE)
    + """
SELECT make_date(year, month, day) AS event_date, event_type, count(*) AS payments, sum(data_amount) AS amount,
       count(*) FILTER (WHERE data_amount IS NULL) AS null_amounts
FROM payment_table GROUP BY ALL"""
)

ACCOUNT_CURRENT_STATUS = (
    _with(TYPED, ACCOUNT_ROWS)
    + """
SELECT data_id AS account_id,
       arg_max(data_new_status, (timestamp, event_id, data_new_status)) AS status,
       arg_max(event_type, (timestamp, event_id, data_new_status)) AS last_event_type,
       max(timestamp) AS last_timestamp, count(DISTINCT event_id) AS events
FROM account_rows
WHERE event_date IS NOT NULL AND data_id IS NOT NULL AND timestamp IS NOT NULL AND data_new_status IS NOT NULL
GROUP BY data_id"""
)

STATUS_TRANSITION_COUNTS = (
    _with(TYPED, ACCOUNT_ROWS, ACCOUNT_TABLE)
    + """
SELECT data_old_status AS old_status, data_new_status AS new_status, count(*) AS events
FROM account_table WHERE event_type = 'status-change' GROUP BY ALL"""
)

INVALID_STATUS_TRANSITIONS = (
    _with(TYPED, ACCOUNT_ROWS, ACCOUNT_TABLE)
    + """
SELECT event_id, event_type, year, month, day, data_id, data_old_status, data_new_status, problem FROM (
  SELECT *, CASE
    WHEN data_new_status IS NULL OR (event_type = 'status-change' AND data_old_status IS NULL) THEN 'missing_status'
    WHEN event_type = 'status-change' AND data_old_status = data_new_status THEN 'unchanged'
    WHEN event_type = 'account-open' AND (data_old_status IS NOT NULL OR data_new_status <> 'PENDING')
      THEN 'unexpected_status'
    WHEN event_type = 'account-close' AND (data_old_status IS NOT NULL OR data_new_status <> 'CLOSED')
      THEN 'unexpected_status' END AS problem
  FROM account_table
) WHERE problem IS NOT NULL"""
)

HOT_ACCOUNTS_DAILY = (
    _with(TYPED, PAYMENT_ROWS, PAYMENT_TABLE)
    + """
SELECT event_date, rank, account, events FROM (
  SELECT event_date, account, events,
         row_number() OVER (PARTITION BY event_date ORDER BY events DESC, account ASC)::INT AS rank
  FROM (SELECT make_date(year, month, day) AS event_date, data_id AS account, count(*) AS events
        FROM payment_table WHERE data_id IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10"""
)

PAYMENT_VELOCITY_ALERTS = (
    _with(TYPED, PAYMENT_ROWS, PAYMENT_TABLE)
    + """,
hours AS (
  SELECT data_id AS account, timestamp, make_date(year, month, day) AS event_date,
         count(*) OVER (PARTITION BY data_id ORDER BY epoch_us(timestamp)
                        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
  FROM payment_table WHERE data_id IS NOT NULL AND timestamp IS NOT NULL
),
accounts AS (
  SELECT account, count(*) AS payments, count(DISTINCT event_date) AS active_days, max(in_hour) AS peak
  FROM hours GROUP BY account
)
SELECT a.account, payments, active_days, payments / active_days AS daily_mean, peak AS peak_hour_payments,
       min(h.timestamp) AS peak_start
FROM accounts a JOIN hours h ON h.account = a.account AND h.in_hour = a.peak
WHERE 2 * peak * active_days > 3 * payments GROUP BY ALL"""
)

ACCOUNT_PAYMENT_FLOWS = (
    _with(TYPED, PAYMENT_ROWS, PAYMENT_TABLE)
    + """
SELECT data_from AS from_account, data_to AS to_account, count(*) AS payments, sum(data_amount) AS amount
FROM payment_table WHERE data_from IS NOT NULL AND data_to IS NOT NULL GROUP BY ALL"""
)

ACCOUNT_NET_FLOW = (
    _with(TYPED, PAYMENT_ROWS, PAYMENT_TABLE)
    + """,
rows AS (SELECT * FROM payment_table WHERE data_amount IS NOT NULL),
accounts AS (SELECT data_to AS account FROM rows WHERE data_to IS NOT NULL
             UNION SELECT data_from FROM rows WHERE data_from IS NOT NULL)
SELECT account, received, paid, (received - paid)::DECIMAL(21,2) AS net, payments FROM (
  SELECT a.account,
         coalesce((SELECT sum(data_amount) FROM rows r WHERE r.data_to = a.account), 0)::DECIMAL(20,2) AS received,
         coalesce((SELECT sum(data_amount) FROM rows r WHERE r.data_from = a.account), 0)::DECIMAL(20,2) AS paid,
         (SELECT count(*) FROM rows r WHERE r.data_to = a.account OR r.data_from = a.account) AS payments
  FROM accounts a
)"""
)

# --- requests and stored tables ---------------------------------------------------------

VALIDATE_LOAD_REQUEST = """
SELECT request_id, problem IS NULL AS valid, problem FROM (
  SELECT r.*, CASE
    WHEN domain IS NULL THEN 'missing_domain'
    WHEN domain NOT IN (SELECT domain FROM event_kinds) THEN 'unknown_domain'
    WHEN event_type IS NULL THEN 'missing_event_type'
    WHEN NOT EXISTS (SELECT 1 FROM event_kinds k WHERE k.domain = r.domain AND k.event_type = r.event_type)
      THEN 'type_not_in_domain'
    WHEN NOT backfill AND (load_date IS NULL OR trim(load_date) = '') THEN 'missing_date'
    WHEN NOT backfill AND (NOT regexp_matches(trim(load_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                           OR try_strptime(trim(load_date), '%Y-%m-%d') IS NULL) THEN 'invalid_date'
  END AS problem
  FROM load_requests r
)"""

SINK_PARQUET_OVERWRITE = "SELECT * FROM landed_account"

SCAN_PARTITIONED = """
SELECT * FROM landed_account
WHERE event_type = 'status-change' AND make_date(year, month, day) BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'"""

PUBLISH_WAREHOUSE_TABLES = """
SELECT 'account' AS table_name, event_type, year, month, day, count(*) AS rows FROM landed_account GROUP BY ALL
UNION ALL
SELECT 'transaction', event_type, year, month, day, count(*) FROM landed_transaction GROUP BY ALL"""

INCREMENTAL_SLICE_MERGE = (
    _with(TYPED, ACCOUNT_ROWS)
    + f""",
batch AS (
  SELECT event_id, timestamp, domain, event_type, data_id, data_old_status, data_new_status, data_reason,
         year(event_date)::INT AS year, month(event_date)::INT AS month, day(event_date)::INT AS day
  FROM account_rows WHERE event_date IS NOT NULL AND received_at >= TIMESTAMPTZ '2024-04-10 00:00:00+00'
),
touched AS (SELECT DISTINCT event_type, year, month, day FROM batch),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type, year, month, day, event_id ORDER BY {ACCOUNT_ORDER}) AS rn
    FROM (SELECT l.* FROM landed_account l JOIN touched USING (event_type, year, month, day)
          UNION ALL SELECT * FROM batch)
  ) WHERE rn = 1
)
SELECT * FROM merged
UNION ALL
SELECT l.* FROM landed_account l ANTI JOIN touched t USING (event_type, year, month, day)"""
)

UPSERT_BY_EVENT_ID = (
    _with(TYPED, ACCOUNT_ROWS)
    + """,
batch AS (
  SELECT event_id, timestamp, domain, event_type, data_id, data_old_status, data_new_status, data_reason,
         year(event_date)::INT AS year, month(event_date)::INT AS month, day(event_date)::INT AS day
  FROM account_rows
  WHERE event_date IS NOT NULL AND event_id IS NOT NULL AND received_at >= TIMESTAMPTZ '2024-04-10 00:00:00+00'
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp DESC NULLS LAST, domain DESC NULLS LAST,
         event_type DESC NULLS LAST, data_id DESC NULLS LAST, data_old_status DESC NULLS LAST,
         data_new_status DESC NULLS LAST, data_reason DESC NULLS LAST, year DESC NULLS LAST,
         month DESC NULLS LAST, day DESC NULLS LAST) AS rn
  FROM (SELECT * FROM landed_account WHERE event_id IS NOT NULL UNION ALL SELECT * FROM batch)
) WHERE rn = 1
UNION ALL
SELECT * FROM landed_account WHERE event_id IS NULL"""
)

RELOAD_LATE_SLICES = (
    _with(TYPED, REGISTERED, LOADABLE)
    + """
SELECT domain, event_type, event_date,
       count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS rows,
       count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2024-04-10 00:00:00+00') AS late_rows
FROM loadable WHERE event_date < DATE '2024-04-10'
GROUP BY domain, event_type, event_date
HAVING count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2024-04-10 00:00:00+00') > 0"""
)

RESUME_BACKFILL = (
    _with(TYPED, REGISTERED, LOADABLE)
    + """,
latest AS (
  SELECT domain, event_type, slice_date, arg_max(status, journal_id) AS status
  FROM load_journal GROUP BY ALL
),
types AS (SELECT DISTINCT domain, event_type FROM load_journal)
SELECT g.domain, g.event_type, g.event_date AS slice_date,
       count(DISTINCT g.event_id) + max(CASE WHEN g.event_id IS NULL THEN 1 ELSE 0 END) AS rows
FROM loadable g JOIN types USING (domain, event_type)
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.domain = g.domain AND l.event_type = g.event_type
                  AND l.slice_date = g.event_date AND l.status = 'committed')
GROUP BY g.domain, g.event_type, g.event_date"""
)

RUN_LOAD_REQUESTS = (
    "WITH checked AS (" + VALIDATE_LOAD_REQUEST.replace("SELECT request_id, problem IS NULL AS valid, problem FROM (", "SELECT *, problem IS NULL AS valid FROM (", 1) + "),"
    + TYPED[1:]
    + ","
    + REGISTERED[1:]
    + ","
    + LOADABLE[1:]
    + """,
slices AS (
  SELECT domain, event_type, event_date,
         count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS rows
  FROM loadable GROUP BY ALL
)
SELECT c.request_id, 'done' AS status, 1::BIGINT AS slices, coalesce(s.rows, 0) AS rows
FROM checked c LEFT JOIN slices s
  ON s.domain = c.domain AND s.event_type = c.event_type
 AND s.event_date = CAST(try_strptime(trim(c.load_date), '%Y-%m-%d') AS DATE)
WHERE c.valid AND NOT c.backfill
UNION ALL
SELECT c.request_id, 'done', count(s.event_date), coalesce(sum(s.rows), 0)
FROM checked c LEFT JOIN slices s ON s.domain = c.domain AND s.event_type = c.event_type
WHERE c.valid AND c.backfill GROUP BY c.request_id
UNION ALL
SELECT request_id, 'rejected', 0, 0 FROM checked WHERE NOT valid"""
)

# --- delivered lines -------------------------------------------------------------------

QUARANTINE_CORRUPT_LINES = """
SELECT line_id, file_name, line_no, line, problem FROM (
  SELECT *, CASE WHEN line IS NULL OR trim(line, ' \t\n\r') = '' THEN 'empty'
                 WHEN NOT json_valid(line) THEN 'not_json'
                 WHEN json_type(line::JSON) <> 'OBJECT' THEN 'not_object' END AS problem
  FROM raw_lines
) WHERE problem IS NOT NULL"""

# --- lateness --------------------------------------------------------------------------

STREAM_LATE_ROWS = f"""
SELECT event_id, timestamp, received_at, lateness_seconds FROM (
  SELECT *, floor((epoch_us(high_mark) - epoch_us(event_time)) / 1e6)::BIGINT AS lateness_seconds FROM (
    SELECT *, max(event_time) OVER (ORDER BY received_at
              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS high_mark
    FROM (SELECT event_id, timestamp, received_at, {instant('timestamp')} AS event_time FROM event_log)
    WHERE event_time IS NOT NULL
  )
) WHERE epoch_us(high_mark) - epoch_us(event_time) > 86400000000::BIGINT"""

STREAM_SLICE_COUNTS = (
    _with(TYPED, REGISTERED, LOADABLE)
    + """
SELECT domain, event_type, event_date,
       count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS events
FROM loadable GROUP BY ALL"""
)

STREAM_LOAD_EVENTS = BACKFILL_ALL

STREAM_HOURLY_PAYMENT_TOTALS = f"""
WITH timed AS (
  SELECT *, {instant('timestamp')} AS event_time FROM event_log
),
marked AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS high_mark
  FROM timed WHERE event_time IS NOT NULL
),
kept AS (
  SELECT event_id, event_type, event_time,
         to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
         data.id AS data_id, data."to" AS data_to, data."from" AS data_from, {amount_of('data.amount')} AS data_amount
  FROM marked
  WHERE domain = 'transaction' AND event_type IN {PAYMENT_TYPES} AND event_id IS NOT NULL
    AND NOT coalesce(epoch_us(high_mark) - epoch_us(event_time) > 86400000000::BIGINT, false)
),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type, window_start, event_id
              ORDER BY event_time DESC, data_id DESC NULLS LAST, data_to DESC NULLS LAST,
                       data_from DESC NULLS LAST, data_amount DESC NULLS LAST) AS rn
    FROM kept
  ) WHERE rn = 1
)
SELECT event_type, window_start, count(*) AS payments, sum(data_amount) AS amount FROM current GROUP BY ALL"""


REGISTRY_FLAT_SCHEMA = """
WITH domains AS (SELECT DISTINCT domain FROM event_kinds),
fields AS (SELECT DISTINCT domain, unnest(payload_fields) AS field,
                  generate_subscripts(payload_fields, 1) AS pos FROM event_kinds)
SELECT domain, position, column_name, data_type FROM domains, (VALUES
  (1, 'event_id', 'string'), (2, 'timestamp', 'timestamp'), (3, 'domain', 'string'), (4, 'event_type', 'string')
) AS e(position, column_name, data_type)
UNION ALL
SELECT domain, (pos + 4)::INT, 'data_' || field,
       CASE WHEN field = 'id' AND domain = 'account' THEN 'int'
            WHEN field = 'amount' THEN 'decimal(10,2)' ELSE 'string' END
FROM fields"""


# Periods of equal status per account, found by numbering rows in time order.
STATUS_HISTORY = f"""
status_rows AS (
  SELECT data_id AS account_id, timestamp AS moment, data_new_status AS status FROM account_table
  WHERE data_id IS NOT NULL AND timestamp IS NOT NULL AND data_new_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY data_id, timestamp ORDER BY event_id DESC NULLS LAST, data_new_status DESC) = 1
),
status_periods AS (
  SELECT account_id, any_value(status) AS status, min(moment) AS valid_from, count(*) AS events
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY moment)
                  - row_number() OVER (PARTITION BY account_id, status ORDER BY moment) AS grp FROM status_rows)
  GROUP BY account_id, status, grp
),
status_history AS (
  SELECT account_id, status, valid_from, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to, events
  FROM status_periods
)"""

ACCOUNT_STATUS_HISTORY = _with(TYPED, ACCOUNT_ROWS, ACCOUNT_TABLE, STATUS_HISTORY) + "SELECT * FROM status_history"


def _held(period: str, account: str) -> str:
    return f"""LEFT JOIN status_history {period} ON {period}.account_id = {int_of(account)}
  AND {period}.valid_from <= p.timestamp AND ({period}.valid_to > p.timestamp OR {period}.valid_to IS NULL)"""


PAYMENT_ACCOUNT_STATUS = (
    _with(TYPED, ACCOUNT_ROWS, PAYMENT_ROWS, ACCOUNT_TABLE, PAYMENT_TABLE, STATUS_HISTORY)
    + f"""SELECT p.*, payer.status AS from_status, receiver.status AS to_status
FROM payment_table p {_held('payer', 'p.data_from')} {_held('receiver', 'p.data_to')}"""
)

RESTATED_PAYMENT_TOTALS = (
    _with(TYPED, PAYMENT_ROWS)
    + f""", final AS (
  SELECT * FROM payment_rows WHERE event_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_type, event_date, event_id ORDER BY {PAYMENT_ORDER}) = 1
),
first AS (
  SELECT * FROM payment_rows WHERE event_date IS NOT NULL AND received_at < (event_date + 1)::TIMESTAMP AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY event_type, event_date, event_id ORDER BY {PAYMENT_ORDER}) = 1
)
SELECT l.event_date, l.event_type, count(f.event_type) AS first_payments, count(*) AS final_payments,
       coalesce(sum(f.data_amount), 0)::DECIMAL(20,2) AS first_amount, coalesce(sum(l.data_amount), 0)::DECIMAL(20,2) AS final_amount,
       (coalesce(sum(l.data_amount), 0) - coalesce(sum(f.data_amount), 0))::DECIMAL(21,2) AS amount_change,
       count(*) FILTER (f.event_type IS NULL OR f.data_amount IS DISTINCT FROM l.data_amount) AS changed_payments
FROM final l LEFT JOIN first f
  ON f.event_type = l.event_type AND f.event_date = l.event_date AND f.event_id IS NOT DISTINCT FROM l.event_id
GROUP BY ALL"""
)

SLICE_FRESHNESS = (
    _with(TYPED)
    + """, landed AS (
  SELECT 'account' AS domain, event_type, try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE AS loaded FROM landed_account
  UNION ALL
  SELECT 'transaction', event_type, try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE FROM landed_transaction
),
newest AS (
  SELECT k.domain, k.event_type, max(loaded) AS newest_loaded
  FROM event_kinds k LEFT JOIN landed USING (domain, event_type) GROUP BY ALL
)
SELECT n.domain, n.event_type, n.newest_loaded,
  (SELECT count(*) FROM landed l WHERE l.domain = n.domain AND l.event_type = n.event_type AND l.loaded = n.newest_loaded) AS loaded_rows,
  max(t.event_date) AS newest_logged,
  median((epoch_us(received_at) - epoch_us(timestamp)) / 1e6) FILTER (t.event_date = n.newest_loaded) AS median_lag_seconds,
  max((epoch_us(received_at) - epoch_us(timestamp)) / 1e6) FILTER (t.event_date = n.newest_loaded) AS max_lag_seconds
FROM newest n LEFT JOIN typed t ON t.domain = n.domain AND t.event_type = n.event_type
GROUP BY ALL"""
)

PURGE_CLOSED_ACCOUNTS = f"""
WITH closed AS (
  SELECT data_id FROM landed_account a WHERE data_id IS NOT NULL GROUP BY data_id
  HAVING max(timestamp) < TIMESTAMPTZ '2024-03-15 00:00:00+00'
     AND bool_or(event_type = 'account-close' AND timestamp = (SELECT max(timestamp) FROM landed_account b WHERE b.data_id = a.data_id))
),
marked AS (
  SELECT 'account' AS domain, event_type, year, month, day, data_id AS account_id FROM landed_account
  UNION ALL
  SELECT 'transaction', event_type, year, month, day, {int_of('data_id')} FROM landed_transaction
)
SELECT domain, event_type, year, month, day, count(c.data_id) AS deleted_rows, count(*) - count(c.data_id) AS kept_rows
FROM marked LEFT JOIN closed c ON c.data_id = account_id GROUP BY ALL HAVING count(c.data_id) > 0"""

# Reference SQL per job name.
BY_JOB = {
    "registry_flat_schema": REGISTRY_FLAT_SCHEMA,
    "filter_event_type": FILTER_EVENT_TYPE,
    "filter_event_date": FILTER_EVENT_DATE,
    "flatten_structs": FLATTEN_STRUCTS,
    "conform_schema": CONFORM_SCHEMA,
    "account_events": ACCOUNT_EVENTS,
    "transaction_events": TRANSACTION_EVENTS,
    "latest_version": LATEST_VERSION,
    "distinct_event_dates": DISTINCT_EVENT_DATES,
    "date_partition_keys": DATE_PARTITION_KEYS,
    "load_day": LOAD_DAY,
    "backfill_event_type": BACKFILL_EVENT_TYPE,
    "backfill_domain": BACKFILL_DOMAIN,
    "backfill_all": BACKFILL_ALL,
    "backfill_hourly": BACKFILL_HOURLY,
    "load_date_all_types": LOAD_DATE_ALL_TYPES,
    "slice_counts": SLICE_COUNTS,
    "load_reconciliation": LOAD_RECONCILIATION,
    "late_arrivals": LATE_ARRIVALS,
    "slices_touched_since": SLICES_TOUCHED_SINCE,
    "version_report": VERSION_REPORT,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "tied_versions": TIED_VERSIONS,
    "cross_slice_event_ids": CROSS_SLICE_EVENT_IDS,
    "orphan_landed_slices": ORPHAN_LANDED_SLICES,
    "store_drift": STORE_DRIFT,
    "quarantine_invalid_events": QUARANTINE_INVALID_EVENTS,
    "cast_failure_report": CAST_FAILURE_REPORT,
    "timestamp_quality_report": TIMESTAMP_QUALITY_REPORT,
    "domain_type_mismatches": DOMAIN_TYPE_MISMATCHES,
    "event_log_profile": EVENT_LOG_PROFILE,
    "daily_payment_totals": DAILY_PAYMENT_TOTALS,
    "account_current_status": ACCOUNT_CURRENT_STATUS,
    "status_transition_counts": STATUS_TRANSITION_COUNTS,
    "invalid_status_transitions": INVALID_STATUS_TRANSITIONS,
    "hot_accounts_daily": HOT_ACCOUNTS_DAILY,
    "payment_velocity_alerts": PAYMENT_VELOCITY_ALERTS,
    "account_payment_flows": ACCOUNT_PAYMENT_FLOWS,
    "account_net_flow": ACCOUNT_NET_FLOW,
    "validate_load_request": VALIDATE_LOAD_REQUEST,
    "sink_parquet_overwrite": SINK_PARQUET_OVERWRITE,
    "scan_partitioned": SCAN_PARTITIONED,
    "publish_warehouse_tables": PUBLISH_WAREHOUSE_TABLES,
    "incremental_slice_merge": INCREMENTAL_SLICE_MERGE,
    "upsert_by_event_id": UPSERT_BY_EVENT_ID,
    "reload_late_slices": RELOAD_LATE_SLICES,
    "resume_backfill": RESUME_BACKFILL,
    "run_load_requests": RUN_LOAD_REQUESTS,
    "quarantine_corrupt_lines": QUARANTINE_CORRUPT_LINES,
    "stream_late_rows": STREAM_LATE_ROWS,
    "stream_slice_counts": STREAM_SLICE_COUNTS,
    "stream_load_events": STREAM_LOAD_EVENTS,
    "stream_hourly_payment_totals": STREAM_HOURLY_PAYMENT_TOTALS,
    "account_status_history": ACCOUNT_STATUS_HISTORY,
    "payment_account_status": PAYMENT_ACCOUNT_STATUS,
    "restated_payment_totals": RESTATED_PAYMENT_TOTALS,
    "slice_freshness": SLICE_FRESHNESS,
    "purge_closed_accounts": PURGE_CLOSED_ACCOUNTS,
}
