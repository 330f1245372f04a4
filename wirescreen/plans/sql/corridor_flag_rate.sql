WITH
s AS (
  SELECT
    coalesce(from_country, CASE WHEN length(from_bic) >= 6 THEN substr(from_bic, 5, 2) END) AS from_cc,
    coalesce(to_country, CASE WHEN length(to_bic) >= 6 THEN substr(to_bic, 5, 2) END) AS to_cc,
    (from_country IN ('AF','IR','KP','MM','SY','YE') OR to_country IN ('AF','IR','KP','MM','SY','YE')) AS hr,
    (amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END >= 1000000) AS ha,
    (amount IN (999, 9999, 99999, 999999)) AS pa,
    (hour(ts) >= 23 OR hour(ts) < 6) AS oh
  FROM wire_payments
  WHERE from_country IS NOT NULL AND to_country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
)
SELECT from_cc, to_cc,
       count(*) AS payments,
       count(*) FILTER (WHERE hr OR ha OR pa OR oh) AS flagged,
       count(*) FILTER (WHERE hr) AS high_risk_country,
       count(*) FILTER (WHERE ha) AS high_amount,
       count(*) FILTER (WHERE pa) AS pattern_amount,
       count(*) FILTER (WHERE oh) AS off_hours,
       count(*) FILTER (WHERE hr OR ha OR pa OR oh) / count(*) AS flagged_share
FROM s GROUP BY from_cc, to_cc
