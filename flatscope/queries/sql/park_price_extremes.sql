WITH means AS (
    SELECT name, count(*) AS n, avg(price_per_sqm) AS mean_price_per_sqm
    FROM priced_pairs
    WHERE kind = 'park' AND distance_km <= 1 AND name IS NOT NULL
    GROUP BY name
)
SELECT 'top' AS side, (row_number() OVER (ORDER BY round(mean_price_per_sqm, 6) DESC, name))::INT AS rank, *
FROM means
QUALIFY rank <= 8
UNION ALL
SELECT 'bottom', (row_number() OVER (ORDER BY round(mean_price_per_sqm, 6), name))::INT AS rank, *
FROM means
QUALIFY rank <= 8
