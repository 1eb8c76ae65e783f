-- The stored flats with NaN read as null, and their unit price.
SELECT *, resale_price / nullif(floor_area_sqm, 0) AS price_per_sqm
FROM (
    SELECT * REPLACE (
        if(isnan(floor_area_sqm), NULL, floor_area_sqm) AS floor_area_sqm,
        if(isnan(resale_price), NULL, resale_price) AS resale_price,
        if(isnan(latitude), NULL, latitude) AS latitude,
        if(isnan(longitude), NULL, longitude) AS longitude
    )
    FROM flats
)
