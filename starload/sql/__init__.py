"""Statements, in DuckDB SQL, of what the loader's queries return.

Each constant is one statement over views named as the input tables
(``payments``, ``chargebacks``, ``feed_lines``, ``dim_members``). They restate the
rules independently of the Spark code and serve as its test oracles. Surrogate
keys are arbitrary, so statements about loaded stars decode keys to values.
"""

from __future__ import annotations

from starload.model import CHARGEBACKS, CURRENCY_CODES, GATEWAY_CODES, METHOD_CODES, PAYMENTS


def _parse(c: str) -> str:
    return (f"(CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END)")


def _too_long(c: str, n: int) -> str:
    return f"coalesce(length(rtrim({c}, ' ')) > {n}, false)"


def _cut(c: str, n: int) -> str:
    return (f"(CASE WHEN length({c}) > {n} AND length(rtrim({c}, ' ')) <= {n} "
            f"THEN left({c}, {n}) ELSE {c} END)")


def _bad(feed) -> str:
    terms = [f"{c} IS NULL" for c in feed.required]
    terms += [_too_long(c, n) for c, n in feed.widths.items()]
    for c in feed.date_columns:
        zero = f" AND {c} <> 0" if c in feed.zero_allowed else ""
        terms.append(f"({c} IS NOT NULL{zero} AND {_parse(c)} IS NULL)")
    return "(" + " OR ".join(terms) + ")"


def _valid_cut(feed, table: str) -> str:
    cols = []
    for c in feed.column_names:
        cols.append(f"{_cut(c, feed.widths[c])} AS {c}" if c in feed.widths else c)
    return (f"SELECT {', '.join(cols)}, file_name, arrived_at FROM {table} "
            f"WHERE NOT {_bad(feed)}")


def _case(c: str, codes) -> str:
    whens = " ".join(f"WHEN {c} = '{code}' THEN {i}" for i, code in enumerate(codes, start=1))
    return f"CAST(CASE {whens} END AS BIGINT)"


VALID_PAYMENTS = _valid_cut(PAYMENTS, "payments")
VALID_CHARGEBACKS = _valid_cut(CHARGEBACKS, "chargebacks")

# Members of the star's dimensions as a load of both feeds finds them.
_STAR_CTES = f"""
vp AS ({VALID_PAYMENTS}),
vc AS ({VALID_CHARGEBACKS}),
fp AS (SELECT * FROM vp WHERE payment_date IS NOT NULL),
fc AS (SELECT * FROM vc WHERE payment_date IS NOT NULL),
currencies AS (
  SELECT currency_code FROM vc WHERE currency_code IS NOT NULL
  UNION SELECT currency_code FROM vp WHERE gateway_code IS NOT NULL AND currency_code IS NOT NULL
)"""

PROJECT_COLUMNS = """
SELECT currency_code, gateway_code, payment_method, payment_date, token_customer,
       is_credit, is_debit, amount FROM payments"""

FILTER_NOT_NULL = """
SELECT payment_id, gateway_code, currency_code FROM payments WHERE gateway_code IS NOT NULL"""

FILTER_COMPARE = """
SELECT chargebacks_id, debit_date, 'zero' AS branch FROM chargebacks WHERE debit_date = 0
UNION ALL
SELECT chargebacks_id, debit_date, 'nonzero' FROM chargebacks WHERE debit_date <> 0"""

SENTINEL_DEFAULT = """
SELECT chargebacks_id, CASE WHEN debit_date = 0 THEN 19000101 ELSE debit_date END AS debit_date
FROM chargebacks"""

CAST_TO_TEXT = """
SELECT chargebacks_id, payment_date, CAST(payment_date AS VARCHAR) AS payment_date_text
FROM chargebacks"""

PARSE_INT_DATE = f"""
SELECT payment_id, payment_date, {_parse('payment_date')} AS fecha,
       (payment_date IS NOT NULL AND {_parse('payment_date')} IS NULL) AS bad
FROM payments"""

DATE_PARTS = f"""
SELECT DISTINCT {_parse('payment_date')} AS fecha,
       CAST(year({_parse('payment_date')}) AS BIGINT) AS anio,
       CAST(month({_parse('payment_date')}) AS BIGINT) AS mes,
       CAST(day({_parse('payment_date')}) AS BIGINT) AS dia
FROM payments WHERE {_parse('payment_date')} IS NOT NULL"""

DERIVE_COLUMNS = """
SELECT member_key AS id_tiempo, CAST(try_strptime(member_value, '%Y-%m-%d') AS DATE) AS fecha,
       CAST(year(CAST(try_strptime(member_value, '%Y-%m-%d') AS DATE)) AS BIGINT) AS anio,
       CAST(month(CAST(try_strptime(member_value, '%Y-%m-%d') AS DATE)) AS BIGINT) AS mes,
       CAST(day(CAST(try_strptime(member_value, '%Y-%m-%d') AS DATE)) AS BIGINT) AS dia
FROM dim_members WHERE dimension = 'tiempo'"""

ENCODE_CURRENCY = f"""
SELECT payment_id, currency_code, {_case('currency_code', CURRENCY_CODES)} AS currency_key
FROM payments"""

ENCODE_GATEWAY = f"""
SELECT payment_id, gateway_code, {_case('gateway_code', GATEWAY_CODES)} AS gateway_key
FROM payments"""

ENCODE_METHOD = f"""
SELECT payment_id, payment_method, {_case('payment_method', METHOD_CODES)} AS method_key
FROM payments"""

DISTINCT_VALUES = "SELECT DISTINCT currency_code FROM payments"

UNION_DISTINCT = """
SELECT currency_code FROM chargebacks
UNION SELECT currency_code FROM payments WHERE gateway_code IS NOT NULL"""

DATE_KEY_JOIN = f"""
SELECT p.payment_id, p.file_name, d.member_key AS id_tiempo
FROM payments p JOIN dim_members d
  ON d.dimension = 'tiempo'
 AND CAST(try_strptime(d.member_value, '%Y-%m-%d') AS DATE) = {_parse('p.payment_date')}"""

ROLE_DATE_KEYS = f"""
WITH d AS (
  SELECT CAST(try_strptime(member_value, '%Y-%m-%d') AS DATE) AS fecha, min(member_key) AS k
  FROM dim_members WHERE dimension = 'tiempo' GROUP BY 1
)
SELECT c.chargebacks_id,
  (SELECT k FROM d WHERE d.fecha = {_parse('c.payment_date')}) AS payment_key,
  (SELECT k FROM d WHERE d.fecha = {_parse('c.notification_date')}) AS notification_key,
  (SELECT k FROM d WHERE d.fecha =
     {_parse('CASE WHEN c.debit_date = 0 THEN 19000101 ELSE c.debit_date END')}) AS debit_key
FROM chargebacks c"""

FEED_ROUTING = """
SELECT 'payments' AS feed, 'stg_payments' AS target, payment_id AS source_id, currency_code,
       token_customer, amount, file_name, arrived_at FROM payments
UNION ALL
SELECT 'chargebacks', 'stg_chargebacks', chargebacks_id, currency_code, token_customer, amount,
       file_name, arrived_at FROM chargebacks"""

TRANSFORM_TO_CUBE = """
SELECT chargebacks_id, payment_date, notification_date,
       CASE WHEN debit_date = 0 THEN 19000101 ELSE debit_date END AS debit_date,
       currency_code, token_customer, amount, is_fraud, file_name, arrived_at
FROM chargebacks"""


def _violations(feed, table: str) -> str:
    parts = []
    for c in feed.required:
        parts.append(f"SELECT '{feed.name}' AS feed, {feed.id_column} AS source_id, file_name, "
                     f"arrived_at, '{c}' AS column_name, 'not_null' AS rule FROM {table} "
                     f"WHERE {c} IS NULL")
    for c, n in feed.widths.items():
        parts.append(f"SELECT '{feed.name}', {feed.id_column}, file_name, arrived_at, '{c}', "
                     f"'length' FROM {table} WHERE {_too_long(c, n)}")
    for c in feed.date_columns:
        zero = f" AND {c} <> 0" if c in feed.zero_allowed else ""
        parts.append(f"SELECT '{feed.name}', {feed.id_column}, file_name, arrived_at, '{c}', "
                     f"'date' FROM {table} WHERE {c} IS NOT NULL{zero} AND {_parse(c)} IS NULL")
    return "\nUNION ALL\n".join(parts)


FEED_VIOLATIONS = _violations(PAYMENTS, "payments") + "\nUNION ALL\n" + _violations(
    CHARGEBACKS, "chargebacks"
)

CHECK_NOT_NULL = """
SELECT 'payments' AS feed, payment_id AS source_id, file_name, 'is_credit' AS column_name,
       true AS blocking FROM payments WHERE is_credit IS NULL
UNION ALL SELECT 'payments', payment_id, file_name, 'is_debit', true FROM payments
  WHERE is_debit IS NULL
UNION ALL SELECT 'payments', payment_id, file_name, 'currency_code', false FROM payments
  WHERE currency_code IS NULL
UNION ALL SELECT 'chargebacks', chargebacks_id, file_name, 'is_fraud', true FROM chargebacks
  WHERE is_fraud IS NULL"""


def _lengths(feed, table: str) -> str:
    parts = []
    for c, n in feed.widths.items():
        parts.append(
            f"SELECT '{feed.name}' AS feed, {feed.id_column} AS source_id, '{c}' AS column_name, "
            f"{c} AS value, CASE WHEN NOT {_too_long(c, n)} THEN left({c}, {n}) END AS stored_value, "
            f"CASE WHEN {_too_long(c, n)} THEN 'too_long' ELSE 'cut' END AS status "
            f"FROM {table} WHERE length({c}) > {n}"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_LENGTH = _lengths(PAYMENTS, "payments") + "\nUNION ALL\n" + _lengths(
    CHARGEBACKS, "chargebacks"
)

CHECK_PRIMARY_KEY = """
SELECT feed, source_id, count(*) AS occurrences FROM (
  SELECT 'payments' AS feed, payment_id AS source_id FROM payments
  UNION ALL SELECT 'chargebacks', chargebacks_id FROM chargebacks) t
GROUP BY feed, source_id HAVING count(*) > 1 OR source_id IS NULL"""

CHECK_FOREIGN_KEYS = f"""
WITH k AS (
  SELECT payment_id, file_name, 'divisa' AS constraint_name,
         {_case('currency_code', CURRENCY_CODES)} AS key_value FROM payments
  UNION ALL SELECT payment_id, file_name, 'gateway', {_case('gateway_code', GATEWAY_CODES)}
  FROM payments
  UNION ALL SELECT payment_id, file_name, 'metodopago', {_case('payment_method', METHOD_CODES)}
  FROM payments
)
SELECT * FROM k WHERE key_value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dim_members d WHERE d.dimension = k.constraint_name AND d.member_key = k.key_value)
"""

LEGACY_DIM_AUDIT = """
SELECT dimension, member_value, count(member_key) AS key_count, min(member_key) AS min_key,
       max(member_key) AS max_key,
       CASE WHEN member_value IS NULL THEN 'null_member' ELSE 'repeated_value' END AS issue
FROM dim_members GROUP BY dimension, member_value
HAVING member_value IS NULL OR count(member_key) > 1"""

LATE_ROW_REPORT = f"""
WITH r AS (
  SELECT 'payments' AS feed, arrived_at, {_parse('payment_date')} AS d FROM payments
  UNION ALL SELECT 'chargebacks', arrived_at, {_parse('notification_date')} FROM chargebacks
), l AS (
  SELECT feed, CAST(date_trunc('month', CAST(timezone('UTC', arrived_at) AS DATE)) AS DATE)
           AS arrival_month,
         CAST(CAST(timezone('UTC', arrived_at) AS DATE) - d AS BIGINT) AS lateness
  FROM r WHERE d IS NOT NULL
)
SELECT feed, arrival_month, count(*) AS dated_rows, count(*) FILTER (WHERE lateness > 7)
       AS late_rows, max(lateness) AS max_lateness_days
FROM l GROUP BY feed, arrival_month"""

REPEATED_ID_VERSIONS = """
WITH v AS (
  SELECT payment_id, currency_code, gateway_code, payment_method, payment_date, token_customer,
         is_credit, is_debit, amount, count(*) AS n, min(arrived_at) AS f, max(arrived_at) AS l
  FROM payments GROUP BY ALL
)
SELECT payment_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS row_count,
       min(f) AS first_arrival, max(l) AS last_arrival
FROM v GROUP BY payment_id HAVING count(*) >= 2"""

DUPLICATE_LINE_REPORT = """
SELECT 'payments' AS feed, file_name, arrived_at, CAST(sum(extra) AS BIGINT) AS extra_rows
FROM (SELECT p2.file_name, p2.arrived_at, p2.extra FROM (
  SELECT *, count(*) - 1 AS extra FROM payments GROUP BY ALL) p2) t
GROUP BY file_name, arrived_at HAVING sum(extra) > 0
UNION ALL
SELECT 'chargebacks', file_name, arrived_at, CAST(sum(extra) AS BIGINT)
FROM (SELECT c2.file_name, c2.arrived_at, c2.extra FROM (
  SELECT *, count(*) - 1 AS extra FROM chargebacks GROUP BY ALL) c2) t
GROUP BY file_name, arrived_at HAVING sum(extra) > 0"""

UNDATED_REJECTS = f"""
WITH {_STAR_CTES.strip()}
SELECT 'payments' AS feed, payment_id AS source_id, file_name, arrived_at, amount,
       'no_payment_date' AS reason FROM vp WHERE payment_date IS NULL
UNION ALL
SELECT 'chargebacks', chargebacks_id, file_name, arrived_at, amount, 'no_payment_date'
FROM vc WHERE payment_date IS NULL"""

_AMOUNT = "CAST(sum(try_cast(amount AS DECIMAL(18,2))) AS DECIMAL(18,2))"

PAYMENTS_BY_MONTH_CURRENCY = f"""
WITH {_STAR_CTES.strip()}
SELECT CAST(year({_parse('payment_date')}) AS BIGINT) AS anio,
       CAST(month({_parse('payment_date')}) AS BIGINT) AS mes,
       CASE WHEN currency_code IN (SELECT currency_code FROM currencies) THEN currency_code END
         AS currency_code,
       count(*) AS payments, {_AMOUNT} AS amount_total
FROM fp GROUP BY ALL"""

CHARGEBACKS_BY_MONTH_CURRENCY = f"""
WITH {_STAR_CTES.strip()}
SELECT CAST(year({_parse('notification_date')}) AS BIGINT) AS anio,
       CAST(month({_parse('notification_date')}) AS BIGINT) AS mes,
       currency_code, count(*) AS chargebacks, count(*) FILTER (WHERE is_fraud = 'Y') AS fraud,
       {_AMOUNT} AS amount_total
FROM fc GROUP BY ALL"""

PAYMENTS_BY_GATEWAY_METHOD = f"""
WITH {_STAR_CTES.strip()}
SELECT CASE WHEN currency_code IN (SELECT currency_code FROM currencies) THEN currency_code END
         AS currency_code,
       gateway_code, payment_method, count(*) AS payments, {_AMOUNT} AS amount_total
FROM fp GROUP BY ALL"""

CHARGEBACK_RATIO_BY_MONTH_CURRENCY = f"""
WITH {_STAR_CTES.strip()},
paid AS (
  SELECT CAST(year({_parse('payment_date')}) AS BIGINT) AS anio,
         CAST(month({_parse('payment_date')}) AS BIGINT) AS mes,
         CASE WHEN currency_code IN (SELECT currency_code FROM currencies) THEN currency_code END
           AS currency_code, {_AMOUNT} AS paid_amount
  FROM fp GROUP BY ALL
), disputed AS (
  SELECT CAST(year({_parse('payment_date')}) AS BIGINT) AS anio,
         CAST(month({_parse('payment_date')}) AS BIGINT) AS mes,
         currency_code, {_AMOUNT} AS disputed_amount
  FROM fc GROUP BY ALL
)
SELECT coalesce(p.anio, d.anio) AS anio, coalesce(p.mes, d.mes) AS mes,
       coalesce(p.currency_code, d.currency_code) AS currency_code,
       coalesce(p.paid_amount, CAST(0 AS DECIMAL(18,2))) AS paid_amount,
       coalesce(d.disputed_amount, CAST(0 AS DECIMAL(18,2))) AS disputed_amount,
       CASE WHEN coalesce(p.paid_amount, 0) <> 0 THEN
         CAST(coalesce(d.disputed_amount, 0) AS DOUBLE) / CAST(p.paid_amount AS DOUBLE) END AS ratio
FROM paid p FULL OUTER JOIN disputed d
  ON p.anio IS NOT DISTINCT FROM d.anio AND p.mes IS NOT DISTINCT FROM d.mes
 AND p.currency_code IS NOT DISTINCT FROM d.currency_code"""

NOTIFICATION_LAG_BY_CURRENCY = f"""
WITH {_STAR_CTES.strip()},
l AS (SELECT currency_code,
             CAST({_parse('notification_date')} - {_parse('payment_date')} AS BIGINT) AS lag
      FROM fc WHERE notification_date IS NOT NULL)
SELECT currency_code, count(*) AS chargebacks, min(lag) AS min_lag_days, max(lag) AS max_lag_days,
       avg(lag) AS avg_lag_days
FROM l GROUP BY currency_code"""

DEBIT_STATUS_BY_MONTH = f"""
WITH {_STAR_CTES.strip()},
d AS (SELECT {_parse('notification_date')} AS n,
             {_parse('CASE WHEN debit_date = 0 THEN 19000101 ELSE debit_date END')} AS dd
      FROM fc)
SELECT CAST(year(n) AS BIGINT) AS anio, CAST(month(n) AS BIGINT) AS mes,
       count(*) FILTER (WHERE dd IS NOT NULL AND dd <> DATE '1900-01-01') AS debited,
       count(*) FILTER (WHERE dd = DATE '1900-01-01') AS pending,
       count(*) FILTER (WHERE dd IS NULL) AS unknown,
       avg(CASE WHEN dd IS NOT NULL AND dd <> DATE '1900-01-01' AND n IS NOT NULL
                THEN dd - n END) AS avg_debit_days
FROM d GROUP BY ALL"""

TOP_CUSTOMERS_BY_CHARGEBACK_AMOUNT = f"""
WITH {_STAR_CTES.strip()},
g AS (SELECT currency_code, token_customer, {_AMOUNT} AS disputed, count(*) AS chargebacks
      FROM fc WHERE currency_code IS NOT NULL AND token_customer IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY currency_code
        ORDER BY disputed DESC NULLS LAST, token_customer COLLATE "binary" ASC) AS INTEGER) AS rank_no
      FROM g)
SELECT currency_code, rank_no, token_customer, disputed, chargebacks FROM r WHERE rank_no <= 10"""

DECODE_FACT_PAYMENTS = f"""
WITH {_STAR_CTES.strip()}
SELECT payment_id AS source_id,
       CASE WHEN currency_code IN (SELECT currency_code FROM currencies) THEN currency_code END
         AS currency_code,
       gateway_code, payment_method, {_parse('payment_date')} AS fecha, token_customer,
       is_credit, is_debit, amount
FROM fp"""

STAR_LOAD = f"""
WITH {_STAR_CTES.strip()},
qp AS (SELECT * FROM payments WHERE {_bad(PAYMENTS)}),
qc AS (SELECT * FROM chargebacks WHERE {_bad(CHARGEBACKS)}),
dates AS (
  SELECT {_parse('payment_date')} AS d FROM vc
  UNION SELECT {_parse('notification_date')} FROM vc
  UNION SELECT {_parse('CASE WHEN debit_date = 0 THEN 19000101 ELSE debit_date END')} FROM vc
  UNION SELECT {_parse('payment_date')} FROM vp
)
SELECT 'tiempo_dim' AS table_name, count(*) AS row_count,
       CAST(NULL AS DECIMAL(18,2)) AS amount_total FROM dates WHERE d IS NOT NULL
UNION ALL SELECT 'divisa_dim', count(*), NULL FROM currencies
UNION ALL SELECT 'gateway_dim', count(DISTINCT gateway_code), NULL FROM vp
UNION ALL SELECT 'metodopago_dim', count(DISTINCT payment_method), NULL FROM vp
UNION ALL SELECT 'fact_payments', count(*), {_AMOUNT} FROM fp
UNION ALL SELECT 'fact_chargebacks', count(*), {_AMOUNT} FROM fc
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM qp) + (SELECT count(*) FROM qc),
  CAST((SELECT coalesce(sum(try_cast(amount AS DECIMAL(18,2))), 0) FROM qp)
     + (SELECT coalesce(sum(try_cast(amount AS DECIMAL(18,2))), 0) FROM qc) AS DECIMAL(18,2))
UNION ALL SELECT 'rejects',
  (SELECT count(*) FROM vp WHERE payment_date IS NULL)
  + (SELECT count(*) FROM vc WHERE payment_date IS NULL),
  CAST((SELECT coalesce(sum(try_cast(amount AS DECIMAL(18,2))), 0) FROM vp WHERE payment_date IS NULL)
     + (SELECT coalesce(sum(try_cast(amount AS DECIMAL(18,2))), 0) FROM vc WHERE payment_date IS NULL)
     AS DECIMAL(18,2))"""

STAGING_FACT_RECONCILIATION = f"""
WITH {_STAR_CTES.strip()}
SELECT 'payments' AS feed, (SELECT count(*) FROM payments) AS staged,
       (SELECT count(*) FROM fp) AS loaded,
       (SELECT count(*) FROM vp WHERE payment_date IS NULL) AS rejected,
       (SELECT count(*) FROM payments WHERE {_bad(PAYMENTS)}) AS quarantined,
       (SELECT {_AMOUNT} FROM payments) AS staged_amount,
       (SELECT {_AMOUNT} FROM fp) AS loaded_amount
UNION ALL
SELECT 'chargebacks', (SELECT count(*) FROM chargebacks), (SELECT count(*) FROM fc),
       (SELECT count(*) FROM vc WHERE payment_date IS NULL),
       (SELECT count(*) FROM chargebacks WHERE {_bad(CHARGEBACKS)}),
       (SELECT {_AMOUNT} FROM chargebacks), (SELECT {_AMOUNT} FROM fc)"""

LOAD_AUDIT = f"""
WITH r AS (
  SELECT 'payments' AS feed, file_name,
         NOT {_bad(PAYMENTS)} AND payment_date IS NOT NULL AS loaded FROM payments
  UNION ALL
  SELECT 'chargebacks', file_name, NOT {_bad(CHARGEBACKS)} AND payment_date IS NOT NULL
  FROM chargebacks
)
SELECT feed, file_name, count(*) AS rows_read, count(*) FILTER (WHERE loaded) AS rows_loaded,
       count(*) FILTER (WHERE NOT loaded) AS rows_refused
FROM r GROUP BY feed, file_name"""

FACT_SNAPSHOT = f"""
WITH {_STAR_CTES.strip()}
SELECT 'fact_payments_procesado' AS snapshot_name, count(*) AS row_count, {_AMOUNT} AS amount_total
FROM fp
UNION ALL SELECT 'fact_chargebacks_procesado', count(*), {_AMOUNT} FROM fc"""

SKIP_EMPTY_BATCH = """
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2021-01-01 00:00:00+00',
                                TIMESTAMPTZ '2021-01-31 23:45:00+00', INTERVAL 15 MINUTE)) AS s
), a AS (
  SELECT arrived_at FROM payments UNION ALL SELECT arrived_at FROM chargebacks
), c AS (
  SELECT to_timestamp(floor(epoch(arrived_at) / 900) * 900) AS s, count(*) AS n FROM a GROUP BY 1
)
SELECT slots.s AS slot_start, coalesce(c.n, 0) AS rows_staged, coalesce(c.n, 0) > 0 AS loaded
FROM slots LEFT JOIN c ON c.s = slots.s"""

STAGING_APPEND = """
SELECT CASE WHEN arrived_at < TIMESTAMPTZ '2022-07-01 00:00:00+00' THEN 1 ELSE 2 END AS batch_id,
       payment_id, currency_code, gateway_code, payment_method, payment_date, token_customer,
       is_credit, is_debit, amount, file_name
FROM payments"""

STAGING_ROTATION = """
WITH b AS (SELECT CAST(year(timezone('UTC', arrived_at)) * 100 + month(timezone('UTC', arrived_at))
                       AS BIGINT) AS batch_id, payment_id FROM payments)
SELECT 'processed' AS status, batch_id, payment_id FROM b
WHERE batch_id = (SELECT max(batch_id) FROM b)"""

_FIRST_ARRIVALS = """
first_p AS (SELECT file_name, min(arrived_at) AS a FROM payments GROUP BY 1),
first_c AS (SELECT file_name, min(arrived_at) AS a FROM chargebacks GROUP BY 1),
sp AS (SELECT p.* FROM payments p JOIN first_p f ON p.file_name = f.file_name AND p.arrived_at = f.a),
sc AS (SELECT c.* FROM chargebacks c JOIN first_c f ON c.file_name = f.file_name AND c.arrived_at = f.a)"""

INGEST_ONCE = f"""
WITH {_FIRST_ARRIVALS.strip()}
SELECT 'payments' AS feed, payment_id AS source_id, file_name, arrived_at FROM sp
UNION ALL SELECT 'chargebacks', chargebacks_id, file_name, arrived_at FROM sc"""

STREAMING_DAILY_TOTALS = f"""
WITH {_FIRST_ARRIVALS.strip()},
v AS (SELECT * FROM ({VALID_PAYMENTS.replace('FROM payments', 'FROM sp')}) x)
SELECT {_parse('payment_date')} AS fecha, currency_code, count(*) AS payments,
       {_AMOUNT} AS amount_total
FROM v WHERE {_parse('payment_date')} IS NOT NULL GROUP BY ALL"""

STREAMING_STAGED_COUNTS = f"""
WITH {_FIRST_ARRIVALS.strip()},
r AS (SELECT 'payments' AS feed, file_name, arrived_at FROM sp
      UNION ALL SELECT 'chargebacks', file_name, arrived_at FROM sc)
SELECT feed, date_trunc('hour', arrived_at) AS arrival_hour, count(DISTINCT file_name) AS files,
       count(*) AS row_count
FROM r GROUP BY ALL"""

INCREMENTAL_LOAD = f"""
WITH {_FIRST_ARRIVALS.strip()},
vp AS ({VALID_PAYMENTS.replace('FROM payments', 'FROM sp')}),
vc AS ({VALID_CHARGEBACKS.replace('FROM chargebacks', 'FROM sc')}),
members AS (
  SELECT member_value AS currency_code FROM dim_members WHERE dimension = 'divisa'
  UNION SELECT currency_code FROM vc UNION SELECT currency_code FROM vp WHERE gateway_code IS NOT NULL
)
SELECT 'payments' AS feed, payment_id AS source_id, file_name,
       CASE WHEN currency_code IN (SELECT currency_code FROM members WHERE currency_code IS NOT NULL)
            THEN currency_code END AS currency_code,
       {_parse('payment_date')} AS fecha, amount
FROM vp WHERE payment_date IS NOT NULL
UNION ALL
SELECT 'chargebacks', chargebacks_id, file_name, currency_code, {_parse('payment_date')}, amount
FROM vc WHERE payment_date IS NOT NULL"""


# Taken feed files, their lines split, typed and refused.
_TAKEN = r"regexp_matches(path, '^(payments|chargebacks)/[^/_.][^/]*\.csv$')"

CSV_DIRECTORY_SCAN = f"""
SELECT split_part(path, '/', 1) AS feed, path, arrived_at, count(*) AS line_count
FROM feed_lines WHERE {_TAKEN} GROUP BY ALL"""

FIELD_COUNT_CHECK = f"""
WITH lines AS (
  SELECT path, line_no, arrived_at, regexp_replace(line, '\\r$', '') AS t
  FROM feed_lines WHERE {_TAKEN}
), n AS (
  SELECT path, line_no, arrived_at,
         length(regexp_replace(t, '"[^"]*"', '', 'g'))
           - length(replace(regexp_replace(t, '"[^"]*"', '', 'g'), ';', '')) + 1 AS n_fields
  FROM lines WHERE t <> ''
)
SELECT path, line_no, arrived_at, CAST(n_fields AS INTEGER) AS n_fields,
       CAST(CASE WHEN path LIKE 'payments/%' THEN 9 ELSE 8 END AS INTEGER) AS expected
FROM n WHERE n_fields <> CASE WHEN path LIKE 'payments/%' THEN 9 ELSE 8 END"""


QUARANTINE_SUMMARY = f"""
SELECT feed, column_name, rule, count(*) AS rows, count(DISTINCT file_name) AS files,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM ({FEED_VIOLATIONS}) v GROUP BY feed, column_name, rule"""

CHARGEBACK_PAYMENT_MATCH = """
WITH k AS (
  SELECT token_customer, payment_date, currency_code, amount, count(*) AS n, min(payment_id) AS f
  FROM payments
  WHERE token_customer IS NOT NULL AND payment_date IS NOT NULL AND currency_code IS NOT NULL
    AND amount IS NOT NULL
  GROUP BY ALL
)
SELECT c.chargebacks_id, c.file_name, c.arrived_at, c.token_customer, c.payment_date,
       c.currency_code, c.amount, coalesce(k.n, 0) AS matched_payments, k.f AS first_payment_id
FROM chargebacks c LEFT JOIN k USING (token_customer, payment_date, currency_code, amount)"""


# Query name → statement, for every query whose result the statements above fix.
BY_QUERY: dict[str, str] = {
    "project_columns": PROJECT_COLUMNS,
    "filter_not_null": FILTER_NOT_NULL,
    "filter_compare": FILTER_COMPARE,
    "sentinel_default": SENTINEL_DEFAULT,
    "cast_to_text": CAST_TO_TEXT,
    "parse_int_date": PARSE_INT_DATE,
    "date_parts": DATE_PARTS,
    "derive_columns": DERIVE_COLUMNS,
    "encode_currency": ENCODE_CURRENCY,
    "encode_gateway": ENCODE_GATEWAY,
    "encode_method": ENCODE_METHOD,
    "distinct_values": DISTINCT_VALUES,
    "union_distinct": UNION_DISTINCT,
    "date_key_join": DATE_KEY_JOIN,
    "role_date_keys": ROLE_DATE_KEYS,
    "feed_routing": FEED_ROUTING,
    "transform_to_cube": TRANSFORM_TO_CUBE,
    "feed_violations": FEED_VIOLATIONS,
    "check_not_null": CHECK_NOT_NULL,
    "check_length": CHECK_LENGTH,
    "check_primary_key": CHECK_PRIMARY_KEY,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "legacy_dim_audit": LEGACY_DIM_AUDIT,
    "late_row_report": LATE_ROW_REPORT,
    "repeated_id_versions": REPEATED_ID_VERSIONS,
    "duplicate_line_report": DUPLICATE_LINE_REPORT,
    "undated_rejects": UNDATED_REJECTS,
    "payments_by_month_currency": PAYMENTS_BY_MONTH_CURRENCY,
    "chargebacks_by_month_currency": CHARGEBACKS_BY_MONTH_CURRENCY,
    "payments_by_gateway_method": PAYMENTS_BY_GATEWAY_METHOD,
    "chargeback_ratio_by_month_currency": CHARGEBACK_RATIO_BY_MONTH_CURRENCY,
    "notification_lag_by_currency": NOTIFICATION_LAG_BY_CURRENCY,
    "debit_status_by_month": DEBIT_STATUS_BY_MONTH,
    "top_customers_by_chargeback_amount": TOP_CUSTOMERS_BY_CHARGEBACK_AMOUNT,
    "decode_fact_payments": DECODE_FACT_PAYMENTS,
    "star_load": STAR_LOAD,
    "staging_fact_reconciliation": STAGING_FACT_RECONCILIATION,
    "load_audit": LOAD_AUDIT,
    "fact_snapshot": FACT_SNAPSHOT,
    "skip_empty_batch": SKIP_EMPTY_BATCH,
    "staging_append": STAGING_APPEND,
    "staging_rotation": STAGING_ROTATION,
    "field_count_check": FIELD_COUNT_CHECK,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "chargeback_payment_match": CHARGEBACK_PAYMENT_MATCH,
}
