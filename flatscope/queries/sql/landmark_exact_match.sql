WITH searches AS (
    SELECT search_val, try_cast(page ->> 'totalNumPages' AS DOUBLE) AS last_page FROM newest_pages WHERE page_num = 1
),
results AS (
    SELECT search_val, page_num, unnest(page -> '$.results[*]') AS result,
           generate_subscripts(page -> '$.results[*]', 1)::INT AS position
    FROM newest_pages
),
matches AS (
    SELECT search_val, page_num, position,
           try_cast(result ->> 'LATITUDE' AS DOUBLE) AS lat, try_cast(result ->> 'LONGITUDE' AS DOUBLE) AS lon
    FROM searches JOIN results USING (search_val)
    WHERE page_num BETWEEN 1 AND last_page AND lower(result ->> 'SEARCHVAL') = lower(replace(search_val, '+', ' '))
    QUALIFY row_number() OVER (PARTITION BY search_val ORDER BY page_num, position) = 1
)
SELECT search_val, page_num, position,
       CASE WHEN isfinite(lat) THEN lat END AS latitude, CASE WHEN isfinite(lon) THEN lon END AS longitude
FROM searches LEFT JOIN matches USING (search_val)
