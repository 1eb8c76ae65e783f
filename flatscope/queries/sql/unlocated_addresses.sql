SELECT block, street_name, count(*) AS n, min(transaction_month) AS first_month,
       max(transaction_month) AS last_month, bool_or(search_val IS NOT NULL) AS was_searched
FROM geocoded_sales
WHERE latitude IS NULL OR longitude IS NULL
GROUP BY block, street_name
