-- Feed rows that break no declared rule, with text cut to its width: the rows a
-- load keeps. Written for DuckDB over views named payments and chargebacks.
WITH p AS (
  SELECT *,
    (is_credit IS NULL OR is_debit IS NULL
     OR coalesce(length(rtrim(currency_code, ' ')) > 3, false) OR coalesce(length(rtrim(gateway_code, ' ')) > 20, false)
     OR coalesce(length(rtrim(payment_method, ' ')) > 20, false) OR coalesce(length(rtrim(token_customer, ' ')) > 50, false)
     OR coalesce(length(rtrim(is_credit, ' ')) > 1, false) OR coalesce(length(rtrim(is_debit, ' ')) > 1, false)
     OR (payment_date IS NOT NULL AND (payment_date NOT BETWEEN 10000000 AND 99999999
         OR try_strptime(CAST(payment_date AS VARCHAR), '%Y%m%d') IS NULL))) AS bad
  FROM payments
), c AS (
  SELECT *,
    (is_fraud IS NULL
     OR coalesce(length(rtrim(currency_code, ' ')) > 3, false) OR coalesce(length(rtrim(token_customer, ' ')) > 50, false)
     OR coalesce(length(rtrim(is_fraud, ' ')) > 1, false)
     OR (payment_date IS NOT NULL AND (payment_date NOT BETWEEN 10000000 AND 99999999
         OR try_strptime(CAST(payment_date AS VARCHAR), '%Y%m%d') IS NULL))
     OR (notification_date IS NOT NULL AND (notification_date NOT BETWEEN 10000000 AND 99999999
         OR try_strptime(CAST(notification_date AS VARCHAR), '%Y%m%d') IS NULL))
     OR (debit_date IS NOT NULL AND debit_date <> 0 AND (debit_date NOT BETWEEN 10000000 AND 99999999
         OR try_strptime(CAST(debit_date AS VARCHAR), '%Y%m%d') IS NULL))) AS bad
  FROM chargebacks
)
SELECT 'payments' AS feed, count(*) FILTER (WHERE bad) AS quarantined,
       count(*) FILTER (WHERE NOT bad AND payment_date IS NULL) AS rejected,
       count(*) FILTER (WHERE NOT bad AND payment_date IS NOT NULL) AS loaded
FROM p
UNION ALL
SELECT 'chargebacks', count(*) FILTER (WHERE bad),
       count(*) FILTER (WHERE NOT bad AND payment_date IS NULL),
       count(*) FILTER (WHERE NOT bad AND payment_date IS NOT NULL)
FROM c
