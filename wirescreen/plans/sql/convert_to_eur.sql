SELECT transaction_id, amount, currency,
  CAST(amount * CASE upper(currency) WHEN 'USD' THEN 0.85 WHEN 'GBP' THEN 1.15 WHEN 'CHF' THEN 0.92 ELSE 1 END AS DECIMAL(22,4)) AS amount_eur
FROM wire_payments WHERE amount IS NOT NULL AND currency IS NOT NULL
