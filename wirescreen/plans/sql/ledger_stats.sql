SELECT count(*) AS total,
       count(*) FILTER (WHERE transaction_type = 'NORMAL') AS normal,
       count(*) FILTER (WHERE transaction_type = 'FRAUD') AS fraud,
       count(*) FILTER (WHERE transaction_type = 'INVALID') AS invalid
FROM wire_payments
