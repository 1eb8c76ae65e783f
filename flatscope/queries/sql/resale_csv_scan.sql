SELECT * REPLACE (
    CASE WHEN isfinite(floor_area_sqm) THEN floor_area_sqm END AS floor_area_sqm,
    CASE WHEN isfinite(resale_price) THEN resale_price END AS resale_price
)
FROM (
    SELECT file_id,
           fields[list_position(header, 'month')] AS transaction_month,
           fields[list_position(header, 'town')] AS town,
           fields[list_position(header, 'flat_type')] AS flat_type,
           fields[list_position(header, 'block')] AS block,
           fields[list_position(header, 'street_name')] AS street_name,
           fields[list_position(header, 'storey_range')] AS storey_range,
           try_cast(fields[list_position(header, 'floor_area_sqm')] AS DOUBLE) AS floor_area_sqm,
           fields[list_position(header, 'flat_model')] AS flat_model,
           fields[list_position(header, 'lease_commence_date')] AS lease_commence_date,
           fields[list_position(header, 'remaining_lease')] AS remaining_lease,
           try_cast(fields[list_position(header, 'resale_price')] AS DOUBLE) AS resale_price
    FROM csv_lines
    WHERE kind = 'resale'
)
WHERE transaction_month >= '2009-01'
