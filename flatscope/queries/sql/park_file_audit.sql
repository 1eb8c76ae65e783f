SELECT file_id,
       coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.features') = 'ARRAY' END, false) AS is_readable,
       count(place) AS n_features,
       count(*) FILTER (NOT is_point) AS n_skipped
FROM amenity_files LEFT JOIN park_features USING (file_id)
WHERE kind = 'park_geojson'
GROUP BY file_id, is_readable
HAVING NOT is_readable OR n_skipped > 0
