WITH spellings AS (
    SELECT flat_model, upper(replace(flat_model, 'ß', 'ss')) AS capitals, count(*) AS n
    FROM flats
    WHERE flat_model IS NOT NULL
    GROUP BY ALL
),
merged AS (
    SELECT *,
           CASE WHEN capitals IN ('PREMIUM APARTMENT', 'PREMIUM APARTMENT LOFT') THEN 'APARTMENT'
                WHEN capitals IN ('EXECUTIVE MAISONETTE', 'IMPROVED-MAISONETTE', 'MODEL A-MAISONETTE',
                                  'PREMIUM MAISONETTE') THEN 'MAISONETTE'
                WHEN capitals IN ('MODEL A2', 'SIMPLIFIED') THEN 'MODEL A'
                WHEN capitals IN ('3GEN', 'MULTI-GENERATION') THEN 'MULTI GENERATION'
                WHEN capitals IN ('ADJOINED FLAT', 'DBSS', 'TERRACE', 'TYPE S1', 'TYPE S2') THEN 'SPECIAL'
                WHEN capitals IN ('2-ROOM', 'IMPROVED') THEN 'STANDARD'
                ELSE capitals
           END AS model
    FROM spellings
)
SELECT flat_model,
       coalesce(array_to_string([run[1] || lower(run[2:]) FOR run IN regexp_extract_all(model, '\pL+|\PL')], ''), '')
           AS standard_model,
       n
FROM merged
