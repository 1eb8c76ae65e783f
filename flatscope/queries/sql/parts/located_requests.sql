-- The valuation requests whose address the geocoder can place.
SELECT r.request_id, h.address AS matched_address, h.latitude, h.longitude
FROM valuation_requests r JOIN geocoder_first_hits h ON h.search_val = replace(r.address, ' ', '+')
WHERE h.latitude IS NOT NULL AND h.longitude IS NOT NULL
