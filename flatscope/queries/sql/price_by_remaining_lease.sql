SELECT remaining_months, remaining_months / 12 AS remaining_years, count(price_per_sqm) AS n,
       avg(price_per_sqm) AS mean_price_per_sqm
FROM (SELECT try_cast(round(remaining_lease * 12) AS BIGINT) AS remaining_months, price_per_sqm FROM cleaned_flats)
WHERE remaining_months IS NOT NULL
GROUP BY remaining_months
