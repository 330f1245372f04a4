SELECT transaction_id, ts, (hour(ts) >= 23 OR hour(ts) < 6) AS fired
FROM wire_payments WHERE ts IS NOT NULL
