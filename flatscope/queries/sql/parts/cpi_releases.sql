-- The monthly values of every readable release; one without entries keeps a row with a null month.
WITH documents AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.Data.row[0].columns') END AS entries
    FROM cpi_responses
),
readable AS (SELECT * FROM documents WHERE json_type(entries) = 'ARRAY'),
listed AS (
    SELECT response_id, unnest(entries::JSON[]) AS entry, generate_subscripts(entries::JSON[], 1) AS place
    FROM readable
),
monthly AS (
    SELECT response_id, place, try_strptime(entry ->> 'key', '%Y %b')::DATE AS month,
           try_cast(entry ->> 'value' AS DOUBLE) AS number
    FROM listed
    WHERE regexp_full_match(entry ->> 'key', '[0-9]{4} [A-Za-z]{3}')
)
SELECT response_id, month, CASE WHEN isfinite(number) THEN number END AS cpi
FROM readable LEFT JOIN monthly USING (response_id)
QUALIFY row_number() OVER (PARTITION BY response_id, month ORDER BY place DESC) = 1
