-- From every known spot to the city centre and to the amenities within a degree of latitude (over 110 km),
-- on the WGS-84 ellipsoid, by six steps of Vincenty's iteration.
WITH RECURSIVE targets AS (
    SELECT amenity_id, kind, latitude, longitude FROM stored_amenities WHERE longitude IS NOT NULL
    UNION ALL
    SELECT NULL, 'centre', 1.299308::DOUBLE, 103.845285::DOUBLE
),
steps AS (
    SELECT 0 AS step, s.latitude, s.longitude, t.amenity_id, t.kind,
           atan((1 - 1 / 298.257223563) * tan(radians(s.latitude))) AS u1,
           atan((1 - 1 / 298.257223563) * tan(radians(t.latitude))) AS u2,
           radians(t.longitude - s.longitude) AS apart, apart AS turn, NULL::DOUBLE AS distance_km
    FROM known_spots s JOIN targets t ON t.kind = 'centre' OR abs(t.latitude - s.latitude) < 1
    UNION ALL
    SELECT step + 1, latitude, longitude, amenity_id, kind, u1, u2, apart,
           apart + (1 - c) * f * sin_heading * (arc + c * sin_arc * (cos_mid + c * cos_arc * (2 * cos_mid ^ 2 - 1))),
           6378.137 * (1 - f) * a * (arc - b * sin_arc * (cos_mid + b / 4 * (
               cos_arc * (2 * cos_mid ^ 2 - 1) - b / 6 * cos_mid * (4 * sin_arc ^ 2 - 3) * (4 * cos_mid ^ 2 - 3)
           )))
    FROM (
        SELECT *, 1 / 298.257223563 AS f,
               sqrt((cos(u2) * sin(turn)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2) AS sin_arc,
               sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn) AS cos_arc,
               atan2(sin_arc, cos_arc) AS arc,
               coalesce(cos(u1) * cos(u2) * sin(turn) / nullif(sin_arc, 0), 0) AS sin_heading,
               1 - sin_heading ^ 2 AS cos2_heading,
               coalesce(cos_arc - 2 * sin(u1) * sin(u2) / nullif(cos2_heading, 0), 0) AS cos_mid,
               f / 16 * cos2_heading * (4 + f * (4 - 3 * cos2_heading)) AS c,
               cos2_heading * (1 / (1 - f) ^ 2 - 1) AS w,
               1 + w / 16384 * (4096 + w * (-768 + w * (320 - 175 * w))) AS a,
               w / 1024 * (256 + w * (-128 + w * (74 - 47 * w))) AS b
        FROM steps
        WHERE step < 6
    )
)
SELECT latitude, longitude, amenity_id, kind, distance_km FROM steps WHERE step = 6
