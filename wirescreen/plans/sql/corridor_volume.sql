WITH e AS (
  SELECT
    coalesce(from_country, CASE WHEN length(from_bic) >= 6 THEN substr(from_bic, 5, 2) END) AS from_cc,
    coalesce(to_country, CASE WHEN length(to_bic) >= 6 THEN substr(to_bic, 5, 2) END) AS to_cc,
    CAST(amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END AS DECIMAL(22,4)) AS amount_eur
  FROM wire_payments WHERE amount IS NOT NULL AND currency IS NOT NULL
)
SELECT from_cc, to_cc, count(*) AS payments, CAST(sum(amount_eur) AS DECIMAL(38,4)) AS volume_eur, max(amount_eur) AS max_eur
FROM e GROUP BY ALL
