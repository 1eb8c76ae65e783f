-- From every known spot to every amenity and to the business district, on the sphere.
SELECT s.latitude, s.longitude, t.amenity_id, t.kind,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(t.latitude - s.latitude) / 2) ^ 2
           + cos(radians(s.latitude)) * cos(radians(t.latitude)) * sin(radians(t.longitude - s.longitude) / 2) ^ 2
       ))) AS distance_km
FROM known_spots s
JOIN (
    SELECT amenity_id, kind, latitude, longitude FROM stored_amenities
    UNION ALL
    SELECT NULL, 'cbd', latitude, longitude FROM geocoder_first_hits WHERE search_val = 'CENTRAL+BOURSE+MRT+Station'
) t ON t.latitude IS NOT NULL AND t.longitude IS NOT NULL
