SELECT flat_id, cpi, resale_price / nullif(cpi, 0) * 100 AS real_resale_price
FROM stored_sales LEFT JOIN cpi_series ON month = transaction_month
