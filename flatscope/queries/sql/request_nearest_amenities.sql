SELECT request_id, s.kind, amenity_id, if(amenity_id IS NULL, '', name) AS name, distance_km, n_within_2km
FROM located_requests JOIN spot_nearest s USING (latitude, longitude) LEFT JOIN amenities USING (amenity_id)
