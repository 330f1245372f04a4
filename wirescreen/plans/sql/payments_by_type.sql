SELECT transaction_id, ts, amount, currency, transaction_type, fraud_pattern, invalid_reason, created_at
FROM wire_payments WHERE transaction_type = 'FRAUD'
