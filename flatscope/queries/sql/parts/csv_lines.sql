-- The non-blank lines of all CSV bodies as lists of unquoted fields, beside their file's header.
WITH bodies AS (
    SELECT 'resale' AS kind, file_id, body FROM resale_files
    UNION ALL
    SELECT kind, file_id, body FROM amenity_files WHERE suffix(kind, '_csv')
),
texts AS (
    SELECT kind, file_id, [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> ''] AS lines FROM bodies
),
numbered AS (SELECT kind, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts),
split AS (
    SELECT kind, file_id, line_no,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM numbered
)
SELECT kind, file_id, h.fields AS header, l.fields
FROM split h JOIN split l USING (kind, file_id)
WHERE h.line_no = 1 AND l.line_no > 1
