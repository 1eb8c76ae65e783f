SELECT flat_id, f.kind, amenity_id, name, type_code, nature_code, distance_km, price_per_sqm
FROM (SELECT flat_id, price_per_sqm, unnest(['mrt', 'school', 'park', 'supermarket']) AS kind FROM stored_sales) f
LEFT JOIN amenity_radius_pairs USING (flat_id, kind)
LEFT JOIN amenities USING (amenity_id)
