-- What a backfill stages, apart from the surrogate ids.
SELECT row_id, transaction_month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price
FROM accepted_sales
QUALIFY row_number() OVER (
    PARTITION BY transaction_month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
                 lease_commence_date, resale_price
    ORDER BY row_id
) = 1
