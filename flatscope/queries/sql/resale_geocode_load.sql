SELECT * EXCLUDE (search_val) REPLACE ((transaction_month || '-01')::DATE AS transaction_month)
FROM geocoded_sales
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
