WITH base AS (
  SELECT from_account, count(*) AS payments,
    CAST(sum(CAST(amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END
             AS DECIMAL(22,4))) FILTER (WHERE currency IS NOT NULL) AS DECIMAL(38,4)) AS volume_eur,
    count(DISTINCT to_account) AS receivers
  FROM wire_payments GROUP BY from_account
), flagged AS (
  SELECT from_account, count(*) FILTER (WHERE
      from_country IN ('AF','IR','KP','MM','SY','YE') OR to_country IN ('AF','IR','KP','MM','SY','YE')
      OR amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END >= 1000000
      OR amount IN (999, 9999, 99999, 999999)
      OR hour(ts) >= 23 OR hour(ts) < 6) AS flagged
  FROM wire_payments
  WHERE from_country IS NOT NULL AND to_country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
  GROUP BY from_account
), small AS (
  SELECT from_account, ts FROM wire_payments WHERE ts IS NOT NULL AND amount < 1000.00
), bursts AS (
  SELECT from_account, max(burst) AS max_burst FROM (
    SELECT from_account, count(*) OVER (PARTITION BY from_account ORDER BY ts
                                        RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW) AS burst
    FROM small
  ) WHERE burst >= 5 GROUP BY from_account
)
SELECT b.from_account, b.payments, b.volume_eur, coalesce(f.flagged, 0) AS flagged,
       CAST(coalesce(f.flagged, 0) AS DOUBLE) / b.payments AS flagged_share, b.receivers,
       coalesce(s.max_burst, 0) AS max_burst
FROM base b LEFT JOIN flagged f USING (from_account) LEFT JOIN bursts s USING (from_account)
