WITH sales AS (
    SELECT transaction_month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
           lease_commence_date, resale_price,
           bool_or(date_diff('month', (transaction_month || '-01')::DATE, landed_at::DATE) IN (0, 1)) AS in_time
    FROM accepted_sales
    WHERE is_live
    GROUP BY ALL
)
SELECT transaction_month AS month, count(*) AS n_sales, count(is_stored) AS n_stored,
       count(*) FILTER (is_stored IS NULL AND in_time) AS n_in_time,
       count(*) FILTER (is_stored IS NULL AND NOT in_time) AS n_missed
FROM sales NATURAL LEFT JOIN (SELECT *, true AS is_stored FROM stored_sale_keys)
GROUP BY transaction_month
