WITH blocks AS (
    SELECT year(transaction_month)::INT AS sale_year, block, street_name, count(*) AS n,
           median(real_resale_price) AS median_real_price,
           arg_min(latitude, flat_id) FILTER (latitude + longitude IS NOT NULL) AS latitude,
           arg_min(longitude, flat_id) FILTER (latitude + longitude IS NOT NULL) AS longitude
    FROM stored_sales JOIN real_price_update USING (flat_id)
    WHERE block IS NOT NULL AND street_name IS NOT NULL AND real_resale_price IS NOT NULL
    GROUP BY sale_year, block, street_name
)
SELECT *,
       coalesce(
           (median_real_price - min(median_real_price) OVER same_year)
               / nullif(max(median_real_price) OVER same_year - min(median_real_price) OVER same_year, 0),
           1
       ) AS norm_price
FROM blocks
WINDOW same_year AS (PARTITION BY sale_year)
