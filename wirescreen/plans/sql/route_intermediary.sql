WITH r AS (
  SELECT transaction_id,
    CASE WHEN length(from_bic) >= 6 THEN substr(from_bic, 5, 2) END AS fcc,
    CASE WHEN length(to_bic) >= 6 THEN substr(to_bic, 5, 2) END AS tcc
  FROM wire_payments
)
SELECT transaction_id,
  (fcc IS NULL OR tcc IS NULL OR fcc <> tcc) AS needed,
  CASE WHEN fcc IS NULL OR tcc IS NULL OR fcc <> tcc THEN
    coalesce(CASE tcc
      WHEN 'US' THEN 'CHASUS33XXX' WHEN 'GB' THEN 'BARCGB22XXX' WHEN 'CA' THEN 'TDOMCATTTOR'
      WHEN 'DE' THEN 'DEUTDEFFXXX' WHEN 'FR' THEN 'BNPAFRPPXXX' WHEN 'JP' THEN 'BOTKJPJTXXX'
      WHEN 'AU' THEN 'ANZBAU3MXXX' WHEN 'CH' THEN 'UBSWCHZHXXX' WHEN 'IT' THEN 'UNCRITMM XXX'
      WHEN 'NL' THEN 'INGBNL2AXXX' WHEN 'ES' THEN 'CAIXESBBXXX' END, 'DEUTDEFFXXX')
  END AS intermediary
FROM r
