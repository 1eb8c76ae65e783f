-- The inverse transverse Mercator projection by the footpoint series (Snyder, 1987).
WITH documents AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.features[*]') END AS features
    FROM amenity_files
    WHERE kind = 'reservoir_json'
),
centroids AS (
    SELECT feature ->> '$.attributes.HYDRO_NAME' AS reservoir,
           try_cast(feature ->> '$.centroid.x' AS DOUBLE) AS x, try_cast(feature ->> '$.centroid.y' AS DOUBLE) AS y
    FROM (SELECT file_id, unnest(features) AS feature, generate_subscripts(features, 1) AS place FROM documents)
    WHERE reservoir IS NOT NULL AND isfinite(x) AND isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY reservoir ORDER BY file_id, place) = 1
),
ellipsoid AS (
    SELECT *, 6378137 AS a, 1 / 298.257223563 AS f, f * (2 - f) AS e2, f / (2 - f) AS n, radians(1 + 22 / 60) AS origin
    FROM centroids
),
rectified AS (
    SELECT *, origin - (3 * n / 2 - 9 * n ^ 3 / 16) * sin(2 * origin) + 15 * n ^ 2 / 16 * sin(4 * origin)
              - 35 * n ^ 3 / 48 * sin(6 * origin) + (y - 38744.572) * (1 + n) / (a * (1 + n ^ 2 / 4)) AS mu
    FROM ellipsoid
),
footpoints AS (
    SELECT *, mu + (3 * n / 2 - 27 * n ^ 3 / 32) * sin(2 * mu) + 21 * n ^ 2 / 16 * sin(4 * mu)
              + 151 * n ^ 3 / 96 * sin(6 * mu) AS phi
    FROM rectified
),
terms AS (
    SELECT *, 1 - e2 * sin(phi) ^ 2 AS w, e2 / (1 - e2) AS ep2, ep2 * cos(phi) ^ 2 AS c, tan(phi) ^ 2 AS t,
           (x - 28001.642) * sqrt(w) / a AS d
    FROM footpoints
)
SELECT reservoir,
       degrees(phi - tan(phi) * w / (1 - e2) * (
           d ^ 2 / 2 - (5 + 3 * t + 10 * c - 4 * c ^ 2 - 9 * ep2) * d ^ 4 / 24
       )) AS latitude,
       103 + 50 / 60 + degrees((
           d - (1 + 2 * t + c) * d ^ 3 / 6 + (5 - 2 * c + 28 * t - 3 * c ^ 2 + 8 * ep2 + 24 * t ^ 2) * d ^ 5 / 120
       ) / cos(phi)) AS longitude
FROM terms
