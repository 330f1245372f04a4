WITH
labelled AS (
  SELECT transaction_type,
         CAST(amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END AS DECIMAL(22,4)) AS threshold
  FROM wire_payments WHERE transaction_type IN ('NORMAL', 'FRAUD') AND amount IS NOT NULL AND currency IS NOT NULL
),
amounts AS (
  SELECT threshold, count(*) FILTER (WHERE transaction_type = 'FRAUD') AS fraud, count(*) FILTER (WHERE transaction_type = 'NORMAL') AS normal
  FROM labelled GROUP BY threshold
),
summed AS (
  SELECT threshold, sum(fraud) OVER (ORDER BY threshold DESC) AS fraud_flagged, sum(normal) OVER (ORDER BY threshold DESC) AS normal_flagged,
         sum(fraud) OVER () AS all_fraud
  FROM amounts
)
SELECT threshold, CAST(fraud_flagged AS BIGINT) AS fraud_flagged, CAST(normal_flagged AS BIGINT) AS normal_flagged,
       CAST(fraud_flagged AS DOUBLE) / CAST(fraud_flagged + normal_flagged AS DOUBLE) AS precision,
       CASE WHEN all_fraud > 0 THEN CAST(fraud_flagged AS DOUBLE) / CAST(all_fraud AS DOUBLE) END AS recall
FROM summed
