SELECT flat_id, kind, amenity_id, distance_km, price_per_sqm
FROM amenity_radius_pairs JOIN stored_sales USING (flat_id)
WHERE kind IN ('mrt', 'supermarket')
QUALIFY row_number() OVER (PARTITION BY flat_id, kind ORDER BY distance_km, amenity_id) = 1
