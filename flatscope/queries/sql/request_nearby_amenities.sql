SELECT request_id, amenity_id, a.kind, if(a.kind = 'park', 'Park', a.name) AS name, a.latitude, a.longitude, distance_km
FROM located_requests JOIN geodesic_distances USING (latitude, longitude) JOIN amenities a USING (amenity_id)
WHERE distance_km <= 2
