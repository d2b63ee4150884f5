"""Statements, in DuckDB SQL, of what the jobs that keep a warehouse in order return.

They read the same views as the other statements and write every rule, code and width out.
"""

from __future__ import annotations


def _real_day(c: str) -> str:
    return f"{c} BETWEEN 10000000 AND 99999999 AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NOT NULL"


def _longer(c: str, n: int) -> str:
    return f"coalesce(length(rtrim({c}, ' ')) > {n}, false)"


def _broken(gateway_width: int = 20) -> tuple[str, str]:
    """Whether a payment or a chargeback breaks a rule."""
    payment = f"""(is_credit IS NULL OR is_debit IS NULL OR {_longer('currency_code', 3)}
      OR {_longer('gateway_code', gateway_width)} OR {_longer('payment_method', 20)} OR {_longer('token_customer', 50)}
      OR {_longer('is_credit', 1)} OR {_longer('is_debit', 1)}
      OR (payment_date IS NOT NULL AND NOT ({_real_day('payment_date')})))"""
    chargeback = f"""(is_fraud IS NULL OR {_longer('currency_code', 3)} OR {_longer('token_customer', 50)}
      OR {_longer('is_fraud', 1)} OR (payment_date IS NOT NULL AND NOT ({_real_day('payment_date')}))
      OR (notification_date IS NOT NULL AND NOT ({_real_day('notification_date')}))
      OR (debit_date IS NOT NULL AND debit_date <> 0 AND NOT ({_real_day('debit_date')})))"""
    return payment, chargeback


def _stored(c: str, n: int) -> str:
    """Text as a column of n characters keeps it: spaces beyond the width are cut."""
    return f"CASE WHEN length({c}) > {n} AND length(rtrim({c}, ' ')) <= {n} THEN left({c}, {n}) ELSE {c} END"


BAD_PAYMENT, BAD_CHARGEBACK = _broken()
YEAR = "CAST(year(timezone('UTC', arrived_at)) AS BIGINT)"
MONEY = "TRY_CAST(CASE WHEN NOT isnan(amount) THEN amount END AS DECIMAL(18, 2))"
LATEST = """arrived_at DESC, currency_code DESC NULLS LAST, gateway_code DESC NULLS LAST,
  payment_method DESC NULLS LAST, payment_date DESC NULLS LAST, token_customer DESC NULLS LAST,
  is_credit DESC, is_debit DESC, amount DESC NULLS LAST, file_name DESC"""

CURRENT_PAYMENTS = f"""
SELECT payment_id, currency_code, gateway_code, payment_method, payment_date, token_customer, is_credit,
       is_debit, amount, file_name, arrived_at, rows_seen
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY {LATEST}) AS place,
             count(*) OVER (PARTITION BY payment_id) AS rows_seen
      FROM payments WHERE NOT {BAD_PAYMENT})
WHERE place = 1"""

# One whole table of current payments per month and one for now
RESTATED_MONTH_TOTALS = f"""
WITH v AS (SELECT *, CAST(try_strptime(CAST(payment_date AS VARCHAR), '%Y%m%d') AS DATE) AS fecha
           FROM payments WHERE NOT {BAD_PAYMENT}),
months AS (SELECT DISTINCT date_trunc('month', fecha) AS month FROM v WHERE fecha IS NOT NULL),
at_close AS (
  SELECT month, v.*, row_number() OVER (PARTITION BY month, payment_id ORDER BY {LATEST}) AS place
  FROM v JOIN months ON timezone('UTC', arrived_at) < month + INTERVAL 1 MONTH + INTERVAL 7 DAY),
now AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY {LATEST}) AS place FROM v),
counted AS (
  SELECT 'close' AS s, fecha, currency_code, amount FROM at_close WHERE place = 1 AND date_trunc('month', fecha) = month
  UNION ALL SELECT 'now', fecha, currency_code, amount FROM now WHERE place = 1 AND fecha IS NOT NULL)
SELECT CAST(year(fecha) AS BIGINT) AS anio, CAST(month(fecha) AS BIGINT) AS mes,
       {_stored('currency_code', 3)} AS currency_code,
       count(*) FILTER (s = 'close') AS payments_at_close, count(*) FILTER (s = 'now') AS payments_now,
       CAST(coalesce(sum({MONEY}) FILTER (s = 'close'), 0) AS DECIMAL(18, 2)) AS amount_at_close,
       CAST(coalesce(sum({MONEY}) FILTER (s = 'now'), 0) AS DECIMAL(18, 2)) AS amount_now
FROM counted GROUP BY 1, 2, 3"""

COMPACT_WAREHOUSE = f"""
WITH p AS (SELECT *, {YEAR} AS b FROM payments WHERE NOT {BAD_PAYMENT}),
c AS (SELECT *, {YEAR} AS b FROM chargebacks WHERE NOT {BAD_CHARGEBACK}),
members AS (
  SELECT 'tiempo_dim' AS t, CAST(payment_date AS VARCHAR) AS v, b FROM p
  UNION ALL SELECT 'tiempo_dim', CAST(payment_date AS VARCHAR), b FROM c
  UNION ALL SELECT 'tiempo_dim', CAST(notification_date AS VARCHAR), b FROM c
  UNION ALL SELECT 'tiempo_dim', CASE WHEN debit_date = 0 THEN '19000101' ELSE CAST(debit_date AS VARCHAR) END, b FROM c
  UNION ALL SELECT 'divisa_dim', {_stored('currency_code', 3)}, b FROM c
  UNION ALL SELECT 'divisa_dim', {_stored('currency_code', 3)}, b FROM p WHERE gateway_code IS NOT NULL
  UNION ALL SELECT 'gateway_dim', {_stored('gateway_code', 20)}, b FROM p
  UNION ALL SELECT 'metodopago_dim', {_stored('payment_method', 20)}, b FROM p),
firsts AS (SELECT t, v, min(b) AS b FROM members WHERE v IS NOT NULL GROUP BY t, v)
SELECT t AS table_name, b AS batch_id, count(*) AS row_count, CAST(NULL AS DECIMAL(18, 2)) AS amount_total
FROM firsts GROUP BY t, b
UNION ALL SELECT 'fact_payments', b, count(*), CAST(sum({MONEY}) AS DECIMAL(18, 2))
FROM p WHERE payment_date IS NOT NULL GROUP BY b
UNION ALL SELECT 'fact_chargebacks', b, count(*), CAST(sum({MONEY}) AS DECIMAL(18, 2))
FROM c WHERE payment_date IS NOT NULL GROUP BY b"""

_STATUS = "CASE WHEN {} THEN 'quarantined' WHEN payment_date IS NULL THEN 'rejected' ELSE 'loaded' END AS status"
QUARANTINE_REPLAY = f"""
SELECT 'payments' AS feed, payment_id AS source_id, file_name, arrived_at, {_STATUS.format(_broken(30)[0])}
FROM payments WHERE {BAD_PAYMENT}
UNION ALL SELECT 'chargebacks', chargebacks_id, file_name, arrived_at, 'quarantined'
FROM chargebacks WHERE {BAD_CHARGEBACK}"""

# Links by the feeds' own ids: the facts' keys depend on the load
CHARGEBACK_PAYMENT_LINKS = f"""
WITH p AS (SELECT *, {_stored('currency_code', 3)} AS currency, {_stored('token_customer', 50)} AS token
           FROM payments WHERE NOT {BAD_PAYMENT} AND payment_date IS NOT NULL AND NOT isnan(amount)),
c AS (SELECT *, {_stored('currency_code', 3)} AS currency, {_stored('token_customer', 50)} AS token,
             row_number() OVER () AS n FROM chargebacks WHERE NOT {BAD_CHARGEBACK} AND payment_date IS NOT NULL)
SELECT c.chargebacks_id AS chargeback_source_id, p.payment_id AS payment_source_id,
       {_stored('p.gateway_code', 20)} AS gateway_code, {_stored('p.payment_method', 20)} AS payment_method,
       count(p.payment_id) OVER (PARTITION BY c.n) AS matches
FROM c LEFT JOIN p ON c.token = p.token AND c.payment_date = p.payment_date AND c.currency = p.currency
  AND c.amount = p.amount"""

LEGACY_STAR_REPAIR = f"""
WITH d AS (SELECT CAST(try_strptime(member_value, '%Y-%m-%d') AS DATE) AS fecha, min(member_key) AS id_tiempo
           FROM dim_members WHERE dimension = 'tiempo' GROUP BY 1)
SELECT payment_id, file_name, id_tiempo
FROM payments JOIN d ON {_real_day('payment_date')}
  AND CAST(try_strptime(CAST(payment_date AS VARCHAR), '%Y%m%d') AS DATE) = fecha"""

BY_QUERY = {
    "current_payments": CURRENT_PAYMENTS,
    "restated_month_totals": RESTATED_MONTH_TOTALS,
    "compact_warehouse": COMPACT_WAREHOUSE,
    "quarantine_replay": QUARANTINE_REPLAY,
    "legacy_star_repair": LEGACY_STAR_REPAIR,
}
