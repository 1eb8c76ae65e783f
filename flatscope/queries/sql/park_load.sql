-- Of the HTML entities, only the five that escaping produces are decoded here.
WITH described AS (
    SELECT *, regexp_extract_all(feature ->> '$.properties.Description', '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells
    FROM park_features
    WHERE is_point
),
named AS (
    SELECT *, CASE WHEN len(cells) > 1 THEN regexp_replace(cells[1], '<[^>]*>', '', 'g') ELSE 'Unnamed' END AS text
    FROM described
)
SELECT text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
           .replace('&amp;', '&') AS park,
       (feature ->> '$.geometry.coordinates[1]')::DOUBLE AS latitude,
       (feature ->> '$.geometry.coordinates[0]')::DOUBLE AS longitude
FROM named
QUALIFY row_number() OVER (PARTITION BY park ORDER BY file_id, place) = 1
