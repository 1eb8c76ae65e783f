-- Every feature of the readable park files, and whether it is a usable point.
WITH documents AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.features[*]') END AS features
    FROM amenity_files
    WHERE kind = 'park_geojson'
)
SELECT *,
       coalesce(
           (feature ->> '$.geometry.type') = 'Point'
           AND json_type(feature, '$.geometry.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND json_type(feature, '$.geometry.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
           false
       ) AS is_point
FROM (SELECT file_id, unnest(features) AS feature, generate_subscripts(features, 1) AS place FROM documents)
