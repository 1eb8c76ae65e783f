SELECT flat_id, s.* EXCLUDE (latitude, longitude)
FROM stored_sales JOIN spot_surroundings s USING (latitude, longitude)
