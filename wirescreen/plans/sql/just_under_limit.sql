SELECT transaction_id, from_account, amount, currency FROM wire_payments WHERE amount BETWEEN 9900.00 AND 9999.99
