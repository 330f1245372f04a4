WITH h AS (
  SELECT transaction_id, from_country, to_country,
    from_country IN ('AF','IR','KP','MM','SY','YE') AS src,
    to_country IN ('AF','IR','KP','MM','SY','YE') AS dst
  FROM wire_payments WHERE from_country IS NOT NULL AND to_country IS NOT NULL
)
SELECT transaction_id, from_country, to_country, (src OR dst) AS fired,
  CASE WHEN src AND dst THEN 'SOURCE & DESTINATION' WHEN src THEN 'SOURCE' WHEN dst THEN 'DESTINATION' END AS side
FROM h
