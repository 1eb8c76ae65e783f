WITH points AS (
    SELECT distance_from_cbd AS x, price_per_sqm AS y
    FROM stored_sales JOIN cbd_distance_update USING (flat_id)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ^ 2 END AS r2
FROM points
