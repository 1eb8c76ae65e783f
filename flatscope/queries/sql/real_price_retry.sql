SELECT flat_id, response_id, resale_price / cpi * 100 AS real_resale_price
FROM stored_sales LEFT JOIN cpi_releases ON month = transaction_month AND cpi <> 0 AND resale_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flat_id ORDER BY response_id) = 1
