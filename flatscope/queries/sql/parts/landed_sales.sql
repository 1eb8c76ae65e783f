-- The landed sales with NaN read as null, and the first thing that is wrong with each, if any.
SELECT *,
       CASE WHEN month IS NULL THEN 'missing month'
            WHEN town IS NULL THEN 'missing town'
            WHEN flat_type IS NULL THEN 'missing flat_type'
            WHEN block IS NULL THEN 'missing block'
            WHEN street_name IS NULL THEN 'missing street_name'
            WHEN storey_range IS NULL THEN 'missing storey_range'
            WHEN floor_area_sqm IS NULL THEN 'missing floor_area_sqm'
            WHEN flat_model IS NULL THEN 'missing flat_model'
            WHEN lease_commence_date IS NULL THEN 'missing lease_commence_date'
            WHEN resale_price IS NULL THEN 'missing resale_price'
            WHEN NOT regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'malformed month'
       END AS reason
FROM (
    SELECT * REPLACE (
        if(isnan(floor_area_sqm), NULL, floor_area_sqm) AS floor_area_sqm,
        if(isnan(resale_price), NULL, resale_price) AS resale_price
    )
    FROM resale_rows
)
