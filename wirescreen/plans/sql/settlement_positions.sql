WITH
latest AS (
  SELECT DISTINCT transaction_id, amount, currency, ts, from_bic, to_bic
  FROM wire_payments p
  WHERE created_at = (SELECT max(created_at) FROM wire_payments q WHERE q.transaction_id = p.transaction_id)
),
usable AS (
  SELECT * FROM latest
  WHERE transaction_id IN (SELECT transaction_id FROM latest GROUP BY transaction_id HAVING count(*) = 1)
    AND amount IS NOT NULL AND ts IS NOT NULL AND trim(currency) <> '' AND trim(from_bic) <> '' AND trim(to_bic) <> ''
),
sides AS (
  SELECT CAST(ts AS DATE) AS day, upper(currency) AS currency, ts, from_bic AS bic, amount AS sent, 0 AS received FROM usable
  UNION ALL
  SELECT CAST(ts AS DATE), upper(currency), ts, to_bic, 0, amount FROM usable
),
keyed AS (
  SELECT *, upper(regexp_replace(bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) AS k FROM sides
),
banked AS (
  SELECT day, currency, ts, sent, received, CASE WHEN length(k) = 8 THEN k || 'XXX' ELSE k END AS bank FROM keyed
),
running AS (
  SELECT *, sum(sent - received) OVER (PARTITION BY day, currency, bank ORDER BY ts RANGE UNBOUNDED PRECEDING) AS debit FROM banked
)
SELECT day, currency, bank, sum(sent) AS sent, sum(received) AS received, sum(received) - sum(sent) AS net,
       greatest(max(debit), 0) AS peak_debit
FROM running GROUP BY day, currency, bank
