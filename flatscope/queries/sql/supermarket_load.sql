WITH merged AS (
    SELECT premise_address, last(business_name ORDER BY row_id) AS business_name,
           right(left(premise_address, -1), 6) AS postal_code
    FROM supermarket_rows
    WHERE premise_address IS NOT NULL
    GROUP BY premise_address
)
SELECT merged.*, latitude, longitude
FROM merged JOIN geocoder_first_hits ON search_val = replace(postal_code, ' ', '+')
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
