WITH
screenable AS (
  SELECT row_number() OVER () AS rid, *
  FROM wire_payments
  WHERE from_country IS NOT NULL AND to_country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
),
fired AS (
  SELECT rid, 1 AS pos, 'HIGH_RISK_COUNTRY_DETECTION' AS rule FROM screenable
  WHERE from_country IN ('AF','IR','KP','MM','SY','YE') OR to_country IN ('AF','IR','KP','MM','SY','YE')
  UNION ALL
  SELECT rid, 2, 'HIGH_AMOUNT_DETECTION' FROM screenable
  WHERE amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END >= 1000000
  UNION ALL
  SELECT rid, 3, 'SUSPICIOUS_REMITTANCE_DETECTION' FROM screenable WHERE amount IN (999, 9999, 99999, 999999)
  UNION ALL
  SELECT rid, 4, 'OFF_HOURS_DETECTION' FROM screenable WHERE hour(ts) >= 23 OR hour(ts) < 6
)
SELECT a.rule AS rule_a, b.rule AS rule_b, count(*) AS payments
FROM fired a JOIN fired b ON a.rid = b.rid AND b.pos >= a.pos
GROUP BY a.rule, b.rule
