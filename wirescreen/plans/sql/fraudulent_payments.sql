WITH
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
)
SELECT transaction_id, ts, amount, currency, fraud_reasons FROM screened WHERE len(fraud_reasons) > 0
