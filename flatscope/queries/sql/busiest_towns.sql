SELECT town, count(*) AS n
FROM flats
WHERE town IS NOT NULL
GROUP BY town
ORDER BY n DESC, town
LIMIT 10
