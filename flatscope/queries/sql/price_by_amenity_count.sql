WITH prices AS (
    SELECT kind, count(*) FILTER (distance_km < 1) AS amenity_count, price_per_sqm
    FROM amenity_price_view
    WHERE kind <> 'supermarket' AND price_per_sqm IS NOT NULL
    GROUP BY flat_id, kind, price_per_sqm
),
quartiles AS (
    SELECT kind, amenity_count, count(*) AS n, quantile_cont(price_per_sqm, 0.25) AS q1,
           quantile_cont(price_per_sqm, 0.5) AS median, quantile_cont(price_per_sqm, 0.75) AS q3
    FROM prices
    GROUP BY kind, amenity_count
),
fenced AS (
    SELECT *, price_per_sqm BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM prices JOIN quartiles USING (kind, amenity_count)
)
SELECT kind, amenity_count, n, q1, median, q3, min(price_per_sqm) FILTER (inside) AS whisker_low,
       max(price_per_sqm) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
