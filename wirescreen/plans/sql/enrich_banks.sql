WITH
-- Cleaned bank directory rows (shared prefix of the bank queries).
loaded AS (
  SELECT
    regexp_replace(bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS bic,
    regexp_replace(country, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS country,
    regexp_replace(country_name, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS country_name,
    regexp_replace(bank_name, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS bank_name,
    regexp_replace(routing_number, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS routing_number,
    regexp_replace(currency, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS currency,
    regexp_replace(iban_prefix, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS iban_prefix_t,
    regexp_replace(iban_length, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS iban_length_t
  FROM bank_directory
),
banks AS (
  SELECT bic, country, country_name, bank_name, routing_number, currency,
    CASE WHEN iban_prefix_t IS NULL OR iban_prefix_t = '' THEN country ELSE iban_prefix_t END AS iban_prefix,
    CASE WHEN regexp_full_match(iban_length_t, '[0-9]+') THEN TRY_CAST(iban_length_t AS INTEGER) END AS iban_length
  FROM loaded WHERE bic IS NOT NULL AND bic <> ''
),
dim AS (
  SELECT
    CASE WHEN length(upper(bic)) = 8 THEN upper(bic) || 'XXX' ELSE upper(bic) END AS bic_key,
    count(DISTINCT (bank_name, country)) AS variants,
    min(bank_name) AS bank_name, min(country) AS country,
    CASE WHEN min(currency) = max(currency) THEN min(currency) END AS currency
  FROM banks GROUP BY 1
),
bank_dim AS (
  SELECT bic_key,
    CASE WHEN variants = 1 THEN bank_name END AS bank_name,
    CASE WHEN variants = 1 THEN country END AS country,
    CASE WHEN variants = 1 THEN currency END AS currency
  FROM dim
),
pay_keys AS (
  SELECT *,
    CASE WHEN length(upper(regexp_replace(from_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'))) = 8
      THEN upper(regexp_replace(from_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) || 'XXX'
      ELSE upper(regexp_replace(from_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) END AS from_key,
    CASE WHEN length(upper(regexp_replace(to_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'))) = 8
      THEN upper(regexp_replace(to_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) || 'XXX'
      ELSE upper(regexp_replace(to_bic, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) END AS to_key
  FROM wire_payments
)
SELECT p.transaction_id, f.bank_name AS from_bank, f.country AS from_bank_country,
       t.bank_name AS to_bank, t.country AS to_bank_country
FROM pay_keys p LEFT JOIN bank_dim f ON p.from_key = f.bic_key LEFT JOIN bank_dim t ON p.to_key = t.bic_key
