SELECT file_id, kind[:-5] AS kind, CASE WHEN kind = 'park_csv' THEN 'Park' ELSE title END AS name,
       CASE WHEN isfinite(lat) THEN lat END AS latitude, CASE WHEN isfinite(lon) THEN lon END AS longitude
FROM (
    SELECT file_id, kind,
           fields[if(kind = 'mrt_csv', list_position(header, 'STN_NAME'), 1)] AS title,
           try_cast(fields[if(kind = 'mrt_csv', list_position(header, 'Latitude'), 2)] AS DOUBLE) AS lat,
           try_cast(fields[if(kind = 'mrt_csv', list_position(header, 'Longitude'), 3)] AS DOUBLE) AS lon
    FROM csv_lines
    WHERE kind <> 'resale'
)
