-- For every known spot and each of six kinds: the nearest amenity under 100 km and the count within 2 km.
SELECT latitude, longitude, kind,
       first(amenity_id ORDER BY distance_km, amenity_id) AS amenity_id,
       coalesce(min(distance_km), 100) AS distance_km,
       count(*) FILTER (distance_km <= 2) AS n_within_2km
FROM (SELECT *, unnest(['school', 'hawker', 'park', 'mall', 'mrt', 'supermarket']) AS kind FROM known_spots)
LEFT JOIN (SELECT * FROM geodesic_distances WHERE distance_km < 100) USING (latitude, longitude, kind)
GROUP BY latitude, longitude, kind
