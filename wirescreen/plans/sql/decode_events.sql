WITH
parsed AS (
  SELECT event_offset, event_key, event_value, received_at,
    CASE WHEN event_value IS NOT NULL AND json_valid(event_value) THEN event_value END AS j
  FROM wire_events
),
classified AS (
  SELECT *,
    CASE
      WHEN event_value IS NULL OR length(event_value) = 0 THEN 'empty'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(j, '$.transaction') IS NULL OR json_type(j, '$.transaction') <> 'OBJECT' THEN 'missing_transaction'
      WHEN json_type(j, '$.transaction.amount') IS NOT NULL AND json_type(j, '$.transaction.amount') <> 'NULL'
           AND (json_type(j, '$.transaction.amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                OR TRY_CAST(json_extract(j, '$.transaction.amount') AS DECIMAL(18,2)) IS NULL) THEN 'bad_field'
      WHEN json_type(j, '$.transaction.timestamp') IS NOT NULL AND json_type(j, '$.transaction.timestamp') <> 'NULL'
           AND (json_type(j, '$.transaction.timestamp') <> 'VARCHAR'
                OR NOT regexp_full_match(json_extract_string(j, '$.transaction.timestamp'),
                                         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
                OR TRY_CAST(substr(json_extract_string(j, '$.transaction.timestamp'), 1, 26) AS TIMESTAMP) IS NULL)
           THEN 'bad_field'
    END AS reason
  FROM parsed
),
decoded AS (
  SELECT event_offset, received_at,
    json_extract_string(j, '$.transaction.transactionId') AS transaction_id,
    json_extract_string(j, '$.transaction.fromAccount') AS from_account,
    json_extract_string(j, '$.transaction.toAccount') AS to_account,
    CAST(json_extract(j, '$.transaction.amount') AS DECIMAL(18,2)) AS amount,
    json_extract_string(j, '$.transaction.currency') AS currency,
    json_extract_string(j, '$.transaction.fromBankSwift') AS from_bic,
    json_extract_string(j, '$.transaction.toBankSwift') AS to_bic,
    json_extract_string(j, '$.transaction.fromBankName') AS from_bank_name,
    json_extract_string(j, '$.transaction.toBankName') AS to_bank_name,
    CAST(substr(json_extract_string(j, '$.transaction.timestamp'), 1, 26) AS TIMESTAMP) AS ts,
    json_extract_string(j, '$.transaction.status') AS status,
    json_extract_string(j, '$.transaction.fromIBAN') AS from_iban,
    json_extract_string(j, '$.transaction.toIBAN') AS to_iban,
    json_extract_string(j, '$.transaction.fromCountryCode') AS from_country,
    json_extract_string(j, '$.transaction.toCountryCode') AS to_country,
    json_extract_string(j, '$.mt103Content') AS mt103
  FROM classified WHERE reason IS NULL
)
SELECT event_offset, transaction_id, from_account, to_account, amount, currency, from_bic, to_bic, from_bank_name, to_bank_name, ts, status, from_iban, to_iban, from_country, to_country, mt103 FROM decoded
