SELECT from_account, count(*) AS payments, count(DISTINCT to_account) AS receivers FROM wire_payments GROUP BY 1
