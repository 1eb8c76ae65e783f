-- Every place at which a stored sale lies or which the geocoder has returned.
SELECT *
FROM (SELECT latitude, longitude FROM stored_sales UNION SELECT latitude, longitude FROM geocoder_first_hits)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
