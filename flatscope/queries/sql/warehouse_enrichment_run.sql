SELECT * EXCLUDE (cpi)
FROM real_price_update JOIN cbd_distance_update USING (flat_id) JOIN amenity_radius_counts USING (flat_id)
