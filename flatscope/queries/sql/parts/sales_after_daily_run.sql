-- The warehouse after the daily run of 2024-04-25, apart from the ids.
SELECT 'stored' AS origin, flat_id AS source_id, transaction_month, town, resale_price, postal, latitude, longitude,
       e.* EXCLUDE (flat_id)
FROM stored_sales JOIN warehouse_enrichment_run e USING (flat_id)
UNION ALL
SELECT 'landed', row_id, (transaction_month || '-01')::DATE, town, resale_price, postal, latitude, longitude,
       resale_price / nullif(cpi, 0) * 100, m.* EXCLUDE (latitude, longitude)
FROM live_sales
JOIN geocoder_first_hits ON search_val = replace(block || ' ' || street_name, ' ', '+')
JOIN spot_measures m USING (latitude, longitude)
LEFT JOIN cpi_series ON strftime(month, '%Y-%m') = transaction_month
