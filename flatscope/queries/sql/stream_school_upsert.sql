SELECT school_name,
       first(postal_code ORDER BY row_id) AS postal_code,
       first(type_code ORDER BY row_id) AS type_code,
       last(nature_code ORDER BY row_id) AS nature_code,
       last(sap_ind ORDER BY row_id) AS sap_ind,
       last(autonomous_ind ORDER BY row_id) AS autonomous_ind,
       last(gifted_ind ORDER BY row_id) AS gifted_ind,
       max(row_id) AS last_row_id
FROM school_rows
WHERE mainlevel_code = 'PRIMARY' AND school_name IS NOT NULL
GROUP BY school_name
