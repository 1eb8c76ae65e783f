-- The sound rows of listed datasets from 2009 on, repeats included.
SELECT * RENAME (month AS transaction_month)
FROM landed_sales JOIN dataset_catalog USING (dataset_id)
WHERE reason IS NULL AND month >= '2009-01'
