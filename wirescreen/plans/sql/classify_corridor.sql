WITH c AS (
  SELECT transaction_id,
    coalesce(from_country, CASE WHEN length(from_bic) >= 6 THEN substr(from_bic, 5, 2) END) AS from_cc,
    coalesce(to_country, CASE WHEN length(to_bic) >= 6 THEN substr(to_bic, 5, 2) END) AS to_cc
  FROM wire_payments
)
SELECT transaction_id, from_cc, to_cc, coalesce(from_cc <> to_cc, false) AS cross_border,
       CASE WHEN coalesce(from_cc <> to_cc, false) THEN 'SHA' ELSE 'OUR' END AS charges
FROM c
