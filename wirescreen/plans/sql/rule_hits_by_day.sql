WITH
alerts AS (
  SELECT transaction_id, CAST(ts AS DATE) AS day, r.rule_name, r.severity
  FROM wire_payments p
  JOIN (VALUES (1, 'HIGH_RISK_COUNTRY_DETECTION', 'HIGH'), (2, 'HIGH_AMOUNT_DETECTION', 'HIGH'),
               (3, 'SUSPICIOUS_REMITTANCE_DETECTION', 'MEDIUM'), (4, 'OFF_HOURS_DETECTION', 'LOW')) r(pos, rule_name, severity)
    ON CASE r.pos
         WHEN 1 THEN p.from_country IN ('AF','IR','KP','MM','SY','YE') OR p.to_country IN ('AF','IR','KP','MM','SY','YE')
         WHEN 2 THEN p.amount * CASE upper(p.currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END >= 1000000
         WHEN 3 THEN p.amount IN (999, 9999, 99999, 999999)
         ELSE hour(p.ts) >= 23 OR hour(p.ts) < 6 END
  WHERE from_country IS NOT NULL AND to_country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
)
SELECT day, rule_name, min(severity) AS severity, count(*) AS alerts, count(DISTINCT transaction_id) AS payments
FROM alerts GROUP BY day, rule_name
