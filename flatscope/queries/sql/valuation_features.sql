SELECT request_id, flat_type_code, storey_code, floor_area_sqm, lease_commence_date,
       s.* EXCLUDE (latitude, longitude), distance_km AS centre_dist,
       region_east, region_north, region_north_east, region_west,
       model_apartment, model_maisonette, model_model_a, model_new_generation, model_special
FROM request_encoding
JOIN located_requests USING (request_id)
JOIN spot_surroundings s USING (latitude, longitude)
JOIN geodesic_distances USING (latitude, longitude)
WHERE kind = 'centre'
