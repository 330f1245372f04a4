WITH sides AS (
  SELECT transaction_id, 'from' AS side, from_iban AS iban FROM wire_payments
  UNION ALL
  SELECT transaction_id, 'to', to_iban FROM wire_payments
), checked AS (
  SELECT *, regexp_full_match(iban, '[A-Z]{2}[0-9]{2}[A-Z0-9]{1,30}') AS shape_ok,
         substr(iban, 5) || substr(iban, 1, 4) AS moved
  FROM sides WHERE iban IS NOT NULL AND iban <> 'This country does not use IBAN'
), digits AS (
  SELECT *, CASE WHEN shape_ok THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(moved, 'A', '10'), 'B', '11'), 'C', '12'), 'D', '13'), 'E', '14'), 'F', '15'), 'G', '16'), 'H', '17'), 'I', '18'), 'J', '19'), 'K', '20'), 'L', '21'), 'M', '22'), 'N', '23'), 'O', '24'), 'P', '25'), 'Q', '26'), 'R', '27'), 'S', '28'), 'T', '29'), 'U', '30'), 'V', '31'), 'W', '32'), 'X', '33'), 'Y', '34'), 'Z', '35') END AS digits FROM checked
)
SELECT transaction_id, side, iban FROM digits
WHERE NOT shape_ok OR ((((((((((((((((((0) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 1, 9) AS BIGINT)) % 97) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 10, 9) AS BIGINT)) % 97) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 19, 9) AS BIGINT)) % 97) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 28, 9) AS BIGINT)) % 97) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 37, 9) AS BIGINT)) % 97) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 46, 9) AS BIGINT)) % 97) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 55, 9) AS BIGINT)) % 97) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 64, 9) AS BIGINT)) % 97) * 1000000000 + CAST(substr(lpad(digits, 81, '0'), 73, 9) AS BIGINT)) % 97 <> 1
