WITH prices AS (
    SELECT town, price_per_sqm FROM stored_sales SEMI JOIN busiest_towns USING (town) WHERE price_per_sqm IS NOT NULL
),
quartiles AS (
    SELECT town, count(*) AS n, quantile_cont(price_per_sqm, 0.25) AS q1,
           quantile_cont(price_per_sqm, 0.5) AS median, quantile_cont(price_per_sqm, 0.75) AS q3
    FROM prices
    GROUP BY town
),
fenced AS (
    SELECT *, price_per_sqm BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM prices JOIN quartiles USING (town)
)
SELECT town, n, q1, median, q3, min(price_per_sqm) FILTER (inside) AS whisker_low,
       max(price_per_sqm) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
