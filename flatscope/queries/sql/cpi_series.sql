SELECT month, cpi
FROM cpi_releases
WHERE month IS NOT NULL AND response_id = (SELECT max(response_id) FROM cpi_releases)
