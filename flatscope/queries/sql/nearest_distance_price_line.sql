WITH points AS (
    SELECT kind, distance_mid AS x, mean_price_per_sqm AS y FROM nearest_distance_price_bins WHERE y IS NOT NULL
)
SELECT kind, count(y) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ^ 2 END AS r2
FROM (SELECT unnest(['mrt', 'supermarket']) AS kind) LEFT JOIN points USING (kind)
GROUP BY kind
