"""Statements, in DuckDB SQL, of what the cube, the customers and the dispute vintages hold."""

from __future__ import annotations

from starload.sql.upkeep import BAD_CHARGEBACK, BAD_PAYMENT, MONEY, _stored

_DATE = "CAST(try_strptime(CAST({} AS VARCHAR), '%Y%m%d') AS DATE)"

# The rows of both facts with their codes; a currency that is no member reads as null
_FACTS = f"""
vp AS (SELECT * REPLACE ({_stored('currency_code', 3)} AS currency_code, {_stored('gateway_code', 20)} AS gateway_code,
         {_stored('payment_method', 20)} AS payment_method, {_stored('token_customer', 50)} AS token_customer)
       FROM payments WHERE NOT {BAD_PAYMENT}),
vc AS (SELECT * REPLACE ({_stored('currency_code', 3)} AS currency_code, {_stored('token_customer', 50)} AS token_customer)
       FROM chargebacks WHERE NOT {BAD_CHARGEBACK}),
currencies AS (SELECT currency_code AS c FROM vc UNION SELECT currency_code FROM vp WHERE gateway_code IS NOT NULL),
fp AS (SELECT vp.* REPLACE (c AS currency_code), {_DATE.format('payment_date')} AS paid, {MONEY} AS money
       FROM vp LEFT JOIN currencies ON c = currency_code WHERE payment_date IS NOT NULL),
fc AS (SELECT *, {_DATE.format('payment_date')} AS paid, {_DATE.format('notification_date')} AS notified, {MONEY} AS money
       FROM vc WHERE payment_date IS NOT NULL)"""

# Each age's totals are counted anew from all chargebacks up to it
DISPUTE_VINTAGES = f"""
WITH {_FACTS},
aged AS (SELECT date_trunc('month', paid) AS m, currency_code AS c, money,
                greatest(0, date_diff('month', paid, notified)) AS age FROM fc WHERE notified IS NOT NULL),
ages AS (SELECT DISTINCT m, c, age FROM aged),
sums AS (
  SELECT m, c, age,
    (SELECT count(*) FROM aged a WHERE a.m = g.m AND a.c IS NOT DISTINCT FROM g.c AND a.age <= g.age) AS chargebacks,
    (SELECT sum(money) FROM aged a WHERE a.m = g.m AND a.c IS NOT DISTINCT FROM g.c AND a.age <= g.age) AS disputed,
    (SELECT sum(money) FROM fp WHERE date_trunc('month', paid) = g.m AND currency_code IS NOT DISTINCT FROM g.c) AS paid
  FROM ages g)
SELECT CAST(year(m) AS BIGINT) AS anio, CAST(month(m) AS BIGINT) AS mes, c AS currency_code, age AS age_months, chargebacks,
       CAST(coalesce(disputed, 0) AS DECIMAL(18, 2)) AS disputed_amount,
       CAST(coalesce(paid, 0) AS DECIMAL(18, 2)) AS paid_amount,
       CASE WHEN coalesce(paid, 0) <> 0 THEN CAST(coalesce(disputed, 0) AS DOUBLE) / CAST(paid AS DOUBLE) END AS ratio
FROM sums"""


def _level(period: str, by_gateway: bool, by_method: bool) -> str:
    anio = "CAST(year(paid) AS BIGINT)" if period != "all" else "CAST(NULL AS BIGINT)"
    mes = "CAST(month(paid) AS BIGINT)" if period == "month" else "CAST(NULL AS BIGINT)"
    return f"""
SELECT currency_code, '{period}' AS period_level, {anio} AS anio, {mes} AS mes,
       {not by_gateway} AS all_gateways, {'gateway_code' if by_gateway else 'NULL'} AS gateway_code,
       {not by_method} AS all_methods, {'payment_method' if by_method else 'NULL'} AS payment_method,
       count(*) AS payments, count(DISTINCT token_customer) AS customers, CAST(sum(money) AS DECIMAL(18, 2)) AS amount_total
FROM fp GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""


PAYMENTS_CUBE = f"WITH {_FACTS}" + "\nUNION ALL".join(
    _level(period, by_gateway, by_method)
    for period in ("all", "year", "month") for by_gateway in (False, True) for by_method in (False, True))

# Without the customers' keys, which depend on the loads
CUSTOMERS = f"""
WITH {_FACTS}
SELECT token_customer, min(paid) AS first_date, max(paid) AS last_date,
       count(*) FILTER (p) AS payments, count(*) FILTER (NOT p) AS chargebacks
FROM (SELECT token_customer, paid, true AS p FROM fp UNION ALL SELECT token_customer, paid, false FROM fc)
WHERE token_customer IS NOT NULL GROUP BY 1"""


def _known(dimension: str, codes: str) -> str:
    return f"SELECT '{dimension}' AS d, unnest(string_split('{codes}', ' ')) AS k"


MERGED_CODES = f"""
WITH {_FACTS},
known AS ({_known('divisa', 'BRL UYP ARS')}
  UNION ALL {_known('gateway', 'SLOPE_PROVIDER SPREEDLY_PAYU SPREEDLY_ADYEN WOMPI ADYEN KALA GOD-PAY WALLET PAYMENT')}
  UNION ALL {_known('metodopago', 'ADJUSTMENT TRANSFER TRANSFER_LINK CREDIT BONO CASH REFUND SMART_LINK CREDIT_CARD '
                    'BOLETO_BANCARIO LENDING ANNULMENT')}),
held AS (SELECT 'divisa' AS d, currency_code AS code FROM fp UNION ALL SELECT 'divisa', currency_code FROM fc
  UNION ALL SELECT 'gateway', gateway_code FROM fp UNION ALL SELECT 'metodopago', payment_method FROM fp),
members AS (SELECT 'divisa' AS d, c AS code FROM currencies UNION SELECT 'gateway', gateway_code FROM vp
  UNION SELECT 'metodopago', payment_method FROM vp),
spelled AS (SELECT *, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS s
            FROM members WHERE code IS NOT NULL)
SELECT d AS dimension, code,
       coalesce((SELECT k FROM known WHERE known.d = m.d AND k = m.s), min(code) OVER (PARTITION BY d, s)) AS kept_code,
       (SELECT count(*) FROM held WHERE held.d = m.d AND held.code = m.code) AS fact_rows
FROM spelled m"""

BY_QUERY = {"merge_code_variants": MERGED_CODES, "dispute_vintages": DISPUTE_VINTAGES, "payments_cube": PAYMENTS_CUBE}
