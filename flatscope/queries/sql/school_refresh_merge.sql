WITH stored AS (SELECT * FROM stored_amenities WHERE kind = 'school'),
updated AS (
    SELECT s.amenity_id AS stored_id, school_name, s.postal_code, s.type_code, i.nature_code, i.sap_ind,
           i.autonomous_ind, i.gifted_ind, h.latitude, h.longitude, 'updated' AS action
    FROM stored s
    JOIN stream_school_upsert i ON i.school_name = s.name
    JOIN geocoder_first_hits h ON h.search_val = replace(s.postal_code, ' ', '+')
    WHERE h.latitude IS NOT NULL AND h.longitude IS NOT NULL
)
SELECT * FROM updated
UNION ALL
SELECT amenity_id, name, postal_code, type_code, nature_code, sap_ind, autonomous_ind, gifted_ind, latitude,
       longitude, 'kept'
FROM stored ANTI JOIN updated ON stored_id = amenity_id
UNION ALL
SELECT NULL, *, 'inserted' FROM school_load ANTI JOIN stored ON name = school_name
