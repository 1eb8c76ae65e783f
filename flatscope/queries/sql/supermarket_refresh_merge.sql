WITH stored AS (SELECT * FROM stored_amenities WHERE kind = 'supermarket')
SELECT s.amenity_id AS stored_id, premise_address, i.business_name, i.latitude, i.longitude,
       if(s.amenity_id IS NULL, 'inserted', 'updated') AS action
FROM supermarket_load i LEFT JOIN stored s USING (premise_address)
UNION ALL
SELECT amenity_id, premise_address, name, latitude, longitude, 'kept'
FROM stored ANTI JOIN supermarket_load USING (premise_address)
