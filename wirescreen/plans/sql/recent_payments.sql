SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, transaction_id ASC NULLS LAST, created_at DESC NULLS LAST) AS INTEGER) AS rank,
       transaction_id, ts, amount, currency, transaction_type
FROM wire_payments
ORDER BY ts DESC NULLS LAST, transaction_id ASC NULLS LAST, created_at DESC NULLS LAST
LIMIT 10
