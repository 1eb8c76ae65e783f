SELECT DISTINCT 'flat' AS layer, block || ' ' || street_name AS name, latitude, longitude, 0.000001::DOUBLE AS height
FROM stored_sales
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'flat', matched_address, latitude, longitude, 1 FROM located_requests
UNION ALL
SELECT DISTINCT ON (amenity_id) kind, name, latitude, longitude, NULL
FROM request_nearby_amenities
WHERE kind <> 'hawker'
