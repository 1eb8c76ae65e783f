WITH prices AS (
    SELECT programme, flag, price_per_sqm
    FROM priced_pairs UNPIVOT (flag FOR programme IN (sap_ind, autonomous_ind, gifted_ind))
    WHERE kind = 'school' AND (programme <> 'autonomous_ind' OR distance_km < 1)
),
quartiles AS (
    SELECT programme, flag, count(*) AS n, quantile_cont(price_per_sqm, 0.25) AS q1,
           quantile_cont(price_per_sqm, 0.5) AS median, quantile_cont(price_per_sqm, 0.75) AS q3
    FROM prices
    GROUP BY programme, flag
),
fenced AS (
    SELECT *, price_per_sqm BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM prices JOIN quartiles USING (programme, flag)
)
SELECT programme, flag, n, q1, median, q3, min(price_per_sqm) FILTER (inside) AS whisker_low,
       max(price_per_sqm) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
