SELECT amenity_id, a.kind, a.name, count(*) AS orphan_pairs
FROM amenity_radius_pairs JOIN amenities a USING (amenity_id)
WHERE (a.kind = 'school'
       AND NOT EXISTS (SELECT 1 FROM school_rows WHERE mainlevel_code = 'PRIMARY' AND school_name = a.name))
   OR (a.kind = 'supermarket'
       AND NOT EXISTS (SELECT 1 FROM supermarket_rows s WHERE s.premise_address = a.premise_address))
GROUP BY ALL
