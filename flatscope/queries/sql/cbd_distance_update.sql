SELECT flat_id, distance_from_cbd
FROM stored_sales LEFT JOIN spot_measures USING (latitude, longitude)
