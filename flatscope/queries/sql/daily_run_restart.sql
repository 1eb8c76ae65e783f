SELECT flat_id, kind, count(amenity_id) AS stored_count, count(amenity_id) AS pair_rows
FROM amenity_price_view
GROUP BY flat_id, kind
