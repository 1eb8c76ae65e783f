SELECT flat_id, distance_km AS centre_dist
FROM stored_sales LEFT JOIN (SELECT * FROM geodesic_distances WHERE kind = 'centre') USING (latitude, longitude)
