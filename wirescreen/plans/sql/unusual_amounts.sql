WITH
latest AS (
  SELECT DISTINCT transaction_id, from_account, amount, currency, ts
  FROM wire_payments p
  WHERE created_at = (SELECT max(created_at) FROM wire_payments q WHERE q.transaction_id = p.transaction_id)
),
usable AS (
  SELECT transaction_id, from_account, ts,
         CAST(amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END AS DECIMAL(22,4)) AS amount_eur
  FROM latest
  WHERE transaction_id IN (SELECT transaction_id FROM latest GROUP BY transaction_id HAVING count(*) = 1)
    AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
),
told AS (
  SELECT *, count(*) OVER earlier AS prior_payments, sum(amount_eur) OVER earlier AS prior_total_eur
  FROM usable
  WINDOW earlier AS (PARTITION BY from_account ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT transaction_id, from_account, ts, amount_eur, prior_payments, prior_total_eur
FROM told WHERE prior_payments >= 5 AND amount_eur * prior_payments > 10 * prior_total_eur
