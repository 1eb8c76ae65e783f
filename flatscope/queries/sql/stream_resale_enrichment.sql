SELECT (transaction_month || '-01')::DATE AS transaction_month, town, flat_type, block, street_name, storey_range,
       floor_area_sqm, flat_model, lease_commence_date, resale_price, postal, latitude, longitude,
       resale_price / nullif(cpi, 0) * 100 AS real_resale_price, m.* EXCLUDE (latitude, longitude)
FROM unstored_sales
JOIN geocoder_first_hits ON search_val = replace(block || ' ' || street_name, ' ', '+')
JOIN spot_measures m USING (latitude, longitude)
LEFT JOIN cpi_series ON strftime(month, '%Y-%m') = transaction_month
