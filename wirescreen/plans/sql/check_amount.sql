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
),
parts AS (
  SELECT *,
    regexp_replace(mt103, '[ \t\n\x0B\f\r]', '', 'g') AS clean,
    regexp_replace(split_part(regexp_replace(CASE WHEN strpos(after52, chr(10) || ':') > 1 THEN substr(after52, 1, strpos(after52, chr(10) || ':') - 1) ELSE after52 END, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), chr(10), 1), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS bic52,
    regexp_replace(split_part(regexp_replace(CASE WHEN strpos(after57, chr(10) || ':') > 1 THEN substr(after57, 1, strpos(after57, chr(10) || ':') - 1) ELSE after57 END, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), chr(10), 1), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS bic57,
    CASE WHEN strpos(after32, chr(10) || ':') > 1 THEN substr(after32, 1, strpos(after32, chr(10) || ':') - 1) ELSE after32 END AS f32
  FROM (SELECT d.*, CASE WHEN strpos(mt103, ':52A:') > 0 THEN substr(mt103, strpos(mt103, ':52A:') + 5) END AS after52, CASE WHEN strpos(mt103, ':57A:') > 0 THEN substr(mt103, strpos(mt103, ':57A:') + 5) END AS after57, regexp_replace(CASE WHEN strpos(mt103, ':32A:') > 0 THEN substr(mt103, strpos(mt103, ':32A:') + 5) END, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS after32 FROM decoded d) x
),
parts2 AS (
  SELECT *, regexp_replace(substr(f32, 10), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS amt FROM parts
),
reasons AS (
  SELECT *,
    CASE WHEN mt103 IS NULL OR regexp_full_match(mt103, '[ \t\n\x0B\f\r]*') THEN 'Content is null or blank'
         WHEN NOT (starts_with(clean, '{1:') AND contains(clean, '{2:') AND contains(clean, '{3:') AND contains(clean, '{4:')
                   AND contains(clean, '{5:') AND ends_with(clean, '}')) THEN 'Missing required MT103 structure blocks' END AS r_envelope,
    CASE WHEN mt103 IS NULL THEN NULL
         WHEN NOT regexp_matches(clean, '\{1:F01[A-Z]{11}[0-9]\}') THEN 'Invalid header block 1 format'
         WHEN NOT regexp_matches(clean, '\{2:I103[A-Z]{11}[0-9][A-Z]\}') THEN 'Invalid header block 2 format' END AS r_headers,
    CASE WHEN mt103 IS NULL THEN NULL
         WHEN NOT contains(mt103, ':20:') THEN 'Missing mandatory field: :20:'
         WHEN NOT contains(mt103, ':23B:') THEN 'Missing mandatory field: :23B:'
         WHEN NOT contains(mt103, ':32A:') THEN 'Missing mandatory field: :32A:' END AS r_mandatory,
    CASE WHEN mt103 IS NULL THEN NULL
         WHEN NOT regexp_matches(clean, '\{5:\{MAC:[A-F0-9]+\}\{CHK:[A-F0-9]+\}\}\z') THEN 'Invalid trailer block 5 format' END AS r_trailer,
    CASE WHEN mt103 IS NULL THEN NULL
         WHEN contains(mt103, '::') THEN 'Invalid field structure: double colons found'
         WHEN regexp_matches(mt103, '(?:\A|\n)[\x00-\x09\x0B-\x20]*:[0-9]{2}[A-Z]?;') THEN 'Invalid field structure: semicolon instead of colon' END AS r_structure,
    CASE WHEN mt103 IS NULL THEN NULL
         WHEN length(bic52) > 11 THEN 'Invalid BIC in field :52A:: BIC length invalid: ' || bic52
         WHEN length(bic52) >= 8 AND NOT regexp_full_match(bic52, '[A-Z]{6}[A-Z0-9]{2}([A-Z0-9]{3})?') THEN 'Invalid BIC in field :52A:: BIC format invalid: ' || bic52
         WHEN length(bic57) > 11 THEN 'Invalid BIC in field :57A:: BIC length invalid: ' || bic57
         WHEN length(bic57) >= 8 AND NOT regexp_full_match(bic57, '[A-Z]{6}[A-Z0-9]{2}([A-Z0-9]{3})?') THEN 'Invalid BIC in field :57A:: BIC format invalid: ' || bic57 END AS r_bics,
    CASE WHEN f32 IS NULL THEN NULL
         WHEN length(f32) < 6 THEN 'Date field too short in :32A:'
         WHEN NOT regexp_full_match(substr(f32, 1, 6), '[0-9]{6}') THEN 'Invalid date format in :32A:'
         WHEN CAST(substr(f32, 3, 2) AS INTEGER) NOT BETWEEN 1 AND 12
              OR CAST(substr(f32, 5, 2) AS INTEGER) NOT BETWEEN 1 AND 31 THEN 'Invalid date values in :32A:' END AS r_date,
    CASE WHEN f32 IS NULL THEN NULL
         WHEN length(f32) <= 9 THEN 'Amount field too short in :32A:'
         WHEN amt = '' THEN 'Empty amount in :32A:'
         WHEN NOT regexp_full_match(regexp_replace(amt, '[^0-9,.\-]', '', 'g'), '[0-9]+([,.][0-9]{1,2})?') THEN 'Invalid amount format: ' || amt END AS r_amount
  FROM parts2
),
verdicts AS (
  SELECT *, coalesce(r_envelope, r_headers, r_mandatory, r_trailer, r_structure, r_bics, r_date, r_amount, 'Valid') AS validation_reason
  FROM reasons
)
SELECT event_offset, r_amount AS reason FROM verdicts WHERE r_amount IS NOT NULL
