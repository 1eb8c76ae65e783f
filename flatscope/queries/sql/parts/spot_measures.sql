-- The distance to the business district and the four amenity counts of every known spot.
SELECT latitude, longitude,
       min(distance_km) FILTER (kind = 'cbd') AS distance_from_cbd,
       count(*) FILTER (kind = 'mrt' AND distance_km <= 2) AS num_mrt_within_radius,
       count(*) FILTER (kind = 'school' AND distance_km <= 2) AS num_pri_sch_within_radius,
       count(*) FILTER (kind = 'park' AND distance_km <= 2) AS num_park_within_radius,
       count(*) FILTER (kind = 'supermarket' AND distance_km <= 2) AS num_supermarkets_within_radius
FROM known_spots LEFT JOIN great_circle_distances USING (latitude, longitude)
GROUP BY latitude, longitude
