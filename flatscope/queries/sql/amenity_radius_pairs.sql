SELECT flat_id, amenity_id, kind, distance_km
FROM stored_sales JOIN great_circle_distances USING (latitude, longitude)
WHERE kind IN ('mrt', 'school', 'park', 'supermarket') AND distance_km <= 2
