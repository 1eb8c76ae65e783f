-- What the daily load of 2024-04-25 stages, apart from the surrogate ids.
SELECT row_id, transaction_month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price
FROM accepted_sales NATURAL ANTI JOIN stored_sale_keys
WHERE is_live AND transaction_month IN ('2024-03', '2024-04')
QUALIFY row_number() OVER (
    PARTITION BY transaction_month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
                 lease_commence_date, resale_price
    ORDER BY row_id
) = 1
