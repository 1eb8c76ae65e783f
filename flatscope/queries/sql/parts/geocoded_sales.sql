-- Every backfilled sale beside the geocoder's answer for its address.
SELECT s.*, h.search_val, h.postal, h.latitude, h.longitude
FROM backfilled_sales s
LEFT JOIN geocoder_first_hits h ON h.search_val = replace(s.block || ' ' || s.street_name, ' ', '+')
