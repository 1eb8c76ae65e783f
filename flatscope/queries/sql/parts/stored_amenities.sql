-- The stored amenities with NaN read as null.
SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude)
FROM amenities
