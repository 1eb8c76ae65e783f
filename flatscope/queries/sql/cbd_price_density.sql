WITH points AS (
    SELECT distance_from_cbd AS x, price_per_sqm AS y
    FROM cbd_distance_update JOIN stored_sales USING (flat_id)
    WHERE x IS NOT NULL AND y IS NOT NULL
),
extent AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS x_low, max(x) + if(min(x) = max(x), 0.5, 0) - x_low AS x_span,
           min(y) - if(min(y) = max(y), 0.5, 0) AS y_low, max(y) + if(min(y) = max(y), 0.5, 0) - y_low AS y_span
    FROM points
)
SELECT least(floor(100 * (x - x_low) / x_span), 99)::INTEGER AS x_bin,
       least(floor(100 * (y - y_low) / y_span), 99)::INTEGER AS y_bin,
       any_value(x_low) + (x_bin + 0.5) * any_value(x_span) / 100 AS distance_km,
       any_value(y_low) + (y_bin + 0.5) * any_value(y_span) / 100 AS price_per_sqm,
       count(*) AS n
FROM points, extent
GROUP BY x_bin, y_bin
