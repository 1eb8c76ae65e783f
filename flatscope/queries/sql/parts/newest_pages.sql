-- The newest answer for each search and page, as JSON; null if it is not valid.
SELECT search_val, page_num, CASE WHEN json_valid(body) THEN body::JSON END AS page
FROM geocoder_responses
QUALIFY row_number() OVER (PARTITION BY search_val, page_num ORDER BY response_id DESC) = 1
