WITH sales AS (SELECT * FROM stored_sales SEMI JOIN busiest_towns USING (town) WHERE flat_type IS NOT NULL)
SELECT town, flat_type, count(price_per_sqm) AS n, avg(price_per_sqm) AS mean_price_per_sqm
FROM (SELECT town, unnest((SELECT list(DISTINCT flat_type) FROM sales)) AS flat_type FROM busiest_towns)
LEFT JOIN sales USING (town, flat_type)
GROUP BY town, flat_type
