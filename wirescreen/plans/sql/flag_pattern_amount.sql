SELECT transaction_id, amount, amount IN (999, 9999, 99999, 999999) AS fired
FROM wire_payments WHERE amount IS NOT NULL
