SELECT DISTINCT row_id, dataset_id, month, reason
FROM landed_sales JOIN dataset_catalog USING (dataset_id)
WHERE reason IS NOT NULL
