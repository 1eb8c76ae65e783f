SELECT s.* EXCLUDE (last_row_id), latitude, longitude
FROM stream_school_upsert s JOIN geocoder_first_hits ON search_val = replace(postal_code, ' ', '+')
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
