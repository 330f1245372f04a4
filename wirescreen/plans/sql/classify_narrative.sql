WITH c AS (
  SELECT transaction_id, amount, ts, substr(coalesce(transaction_id, ''), 1, 8) AS id8,
    coalesce(coalesce(from_country, CASE WHEN length(from_bic) >= 6 THEN substr(from_bic, 5, 2) END)
             <> coalesce(to_country, CASE WHEN length(to_bic) >= 6 THEN substr(to_bic, 5, 2) END), false) AS cross_border
  FROM wire_payments WHERE amount IS NOT NULL AND ts IS NOT NULL
)
SELECT transaction_id,
  CAST(CASE WHEN amount >= 15000 THEN 1 WHEN amount % 1000 = 0 THEN 2 WHEN hour(ts) BETWEEN 2 AND 5 THEN 3
            WHEN amount >= 9999 AND amount < 10000 THEN 4 WHEN amount < 1000 THEN 5 WHEN cross_border THEN 6 ELSE 7 END AS INTEGER) AS class,
  CASE WHEN amount >= 15000 THEN 'Large value transfer - Ref: ' || id8
       WHEN amount % 1000 = 0 THEN 'Business payment - Invoice: ' || id8
       WHEN hour(ts) BETWEEN 2 AND 5 THEN 'Urgent payment required - Ref: ' || id8
       WHEN amount >= 9999 AND amount < 10000 THEN 'Trade settlement - Contract: ' || id8
       WHEN amount < 1000 THEN 'Service payment - Multiple invoices'
       WHEN cross_border THEN 'International trade payment - Ref: ' || id8
       ELSE 'Commercial payment - TXN: ' || id8 END AS narrative
FROM c
