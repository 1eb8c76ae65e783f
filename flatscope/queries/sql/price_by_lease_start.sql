SELECT year(lease_commence_date)::INT AS lease_year, count(price_per_sqm) AS n, avg(price_per_sqm) AS mean_price_per_sqm
FROM cleaned_flats
WHERE lease_year IS NOT NULL
GROUP BY lease_year
