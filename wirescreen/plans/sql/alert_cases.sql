WITH
alerts AS (
  SELECT p.from_account, p.ts, p.transaction_id, r.pos, r.rule_name, r.severity
  FROM wire_payments p
  JOIN (VALUES (1, 'HIGH_RISK_COUNTRY_DETECTION', 'HIGH'), (2, 'HIGH_AMOUNT_DETECTION', 'HIGH'),
               (3, 'SUSPICIOUS_REMITTANCE_DETECTION', 'MEDIUM'), (4, 'OFF_HOURS_DETECTION', 'LOW')) r(pos, rule_name, severity)
    ON CASE r.pos
         WHEN 1 THEN p.from_country IN ('AF','IR','KP','MM','SY','YE') OR p.to_country IN ('AF','IR','KP','MM','SY','YE')
         WHEN 2 THEN p.amount * CASE upper(p.currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END >= 1000000
         WHEN 3 THEN p.amount IN (999, 9999, 99999, 999999)
         ELSE hour(p.ts) >= 23 OR hour(p.ts) < 6 END
  WHERE from_country IS NOT NULL AND to_country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
),
times AS (SELECT DISTINCT from_account, ts FROM alerts),
opened AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY from_account ORDER BY ts) <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS opens FROM times
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY from_account ORDER BY ts) AS n FROM opened)
SELECT a.from_account, min(a.ts) AS case_start, max(a.ts) AS case_end, count(DISTINCT a.transaction_id) AS payments,
       list_transform(list_sort(list(DISTINCT {'pos': a.pos, 'name': a.rule_name})), lambda x: x.name) AS rules,
       CASE min(CASE a.severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END) WHEN 1 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM alerts a JOIN numbered n ON a.from_account = n.from_account AND a.ts = n.ts
GROUP BY a.from_account, n.n
