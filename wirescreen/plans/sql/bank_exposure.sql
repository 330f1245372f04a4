WITH
loaded AS (
  SELECT regexp_replace(bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS bic,
         regexp_replace(country, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS country,
         regexp_replace(bank_name, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS bank_name
  FROM bank_directory
),
dim AS (
  SELECT CASE WHEN length(upper(bic)) = 8 THEN upper(bic) || 'XXX' ELSE upper(bic) END AS bic_key,
         CASE WHEN count(DISTINCT (bank_name, country)) = 1 THEN min(bank_name) END AS bank
  FROM loaded WHERE bic IS NOT NULL AND bic <> '' GROUP BY 1
),
screened AS (
  SELECT *,
    list_filter([
      CASE WHEN from_country IN ('AF','IR','KP','MM','SY','YE') OR to_country IN ('AF','IR','KP','MM','SY','YE')
        THEN 'HIGH_RISK_COUNTRY_DETECTION: Detects transactions to/from high-risk countries (AF, IR, KP, MM, SY, YE)' END,
      CASE WHEN amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END >= 1000000
        THEN 'HIGH_AMOUNT_DETECTION: Detects transactions with amounts ≥ 1,000,000 (or equivalent) - Large value transfers' END,
      CASE WHEN amount IN (999, 9999, 99999, 999999)
        THEN 'SUSPICIOUS_REMITTANCE_DETECTION: Detects transactions with suspicious pattern amounts (999, 9999, 99999, 999999)' END,
      CASE WHEN hour(ts) >= 23 OR hour(ts) < 6
        THEN 'OFF_HOURS_DETECTION: Detects transactions occurring during off-hours (23:00-05:59) - Unusual timing patterns' END
    ], lambda x: x IS NOT NULL) AS fraud_reasons
  FROM wire_payments
  WHERE from_country IS NOT NULL AND to_country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
),
keyed AS (
  SELECT CASE WHEN length(upper(regexp_replace(from_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'))) = 8
              THEN upper(regexp_replace(from_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) || 'XXX'
              ELSE upper(regexp_replace(from_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) END AS bic_key,
    CAST(amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END AS DECIMAL(22,4)) AS amount_eur,
    len(fraud_reasons) > 0 AS fraudulent
  FROM screened
),
agg AS (
  SELECT bic_key, count(*) AS payments, CAST(sum(amount_eur) AS DECIMAL(38,4)) AS volume_eur,
         count(*) FILTER (WHERE fraudulent) AS flagged
  FROM keyed GROUP BY bic_key
)
SELECT a.bic_key, d.bank, a.payments, a.volume_eur, a.flagged,
       CAST(row_number() OVER (ORDER BY a.volume_eur DESC, a.bic_key ASC NULLS FIRST) AS INTEGER) AS rank
FROM agg a LEFT JOIN dim d ON a.bic_key = d.bic_key
