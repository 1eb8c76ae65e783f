-- A row of nulls keeps every feature in the result when there are no flats.
SELECT feature, count(number) AS n, avg(number) AS mean, if(min(number) = max(number), 1, stddev_pop(number)) AS scale
FROM (
    SELECT COLUMNS('floor_area_sqm|lease_epoch|within_radius')::DOUBLE
    FROM encoded_flats JOIN stored_sales USING (flat_id) JOIN amenity_radius_counts USING (flat_id)
    UNION ALL BY NAME
    SELECT NULL AS floor_area_sqm
) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(*)))
GROUP BY feature
