WITH small AS (
  SELECT transaction_id, from_account, ts, amount FROM wire_payments WHERE ts IS NOT NULL AND amount < 1000.00
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY from_account ORDER BY ts
                           RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW) AS burst
  FROM small
)
SELECT transaction_id, from_account, ts, amount, burst FROM counted WHERE burst >= 5
