SELECT flat_id, count(amenity_id) AS n,
       coalesce(list(amenity_id ORDER BY distance_km, amenity_id) FILTER (kind = 'mrt'), []) AS station_ids,
       coalesce(list(distance_km ORDER BY distance_km, amenity_id) FILTER (kind = 'mrt'), []) AS distances_km
FROM flats LEFT JOIN (SELECT * FROM amenity_radius_pairs WHERE kind = 'mrt') USING (flat_id)
GROUP BY flat_id
