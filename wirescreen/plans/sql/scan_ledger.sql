SELECT * FROM wire_payments
