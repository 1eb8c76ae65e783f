SELECT search_val,
       CASE WHEN isfinite(lat) THEN lat END AS latitude,
       CASE WHEN isfinite(lon) THEN lon END AS longitude,
       page ->> '$.results[0].POSTAL' AS postal,
       page ->> '$.results[0].ADDRESS' AS address
FROM (
    SELECT *, try_cast(page ->> '$.results[0].LATITUDE' AS DOUBLE) AS lat,
           try_cast(page ->> '$.results[0].LONGITUDE' AS DOUBLE) AS lon
    FROM newest_pages
    WHERE page_num = 1
)
