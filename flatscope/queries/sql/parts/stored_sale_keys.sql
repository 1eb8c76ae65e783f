-- The distinct keys of the stored sales, with the month as text.
SELECT DISTINCT strftime(transaction_month, '%Y-%m') AS transaction_month, town, flat_type, block, street_name,
       storey_range, floor_area_sqm, flat_model, lease_commence_date, resale_price
FROM stored_sales
