WITH ids AS (
  SELECT transaction_id,
         count(*) AS saves,
         count(DISTINCT {'transaction_id': transaction_id, 'from_account': from_account, 'to_account': to_account,
                         'amount': amount, 'currency': currency, 'from_bic': from_bic, 'to_bic': to_bic,
                         'from_bank_name': from_bank_name, 'to_bank_name': to_bank_name, 'ts': ts, 'status': status,
                         'from_iban': from_iban, 'to_iban': to_iban, 'from_country': from_country,
                         'to_country': to_country, 'transaction_type': transaction_type,
                         'fraud_pattern': fraud_pattern, 'invalid_reason': invalid_reason,
                         'created_at': created_at}) AS versions,
         count(DISTINCT status) AS statuses,
         min(created_at) AS first_saved,
         max(created_at) AS last_saved
  FROM wire_payments
  WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id
  HAVING count(*) > 1
),
latest AS (
  SELECT p.transaction_id, max(p.status) AS latest_status
  FROM wire_payments p JOIN ids i ON p.transaction_id = i.transaction_id
  WHERE p.created_at IS NOT DISTINCT FROM i.last_saved
  GROUP BY p.transaction_id
)
SELECT i.transaction_id, i.saves, i.versions, i.statuses, i.first_saved, i.last_saved, l.latest_status
FROM ids i LEFT JOIN latest l ON i.transaction_id = l.transaction_id
