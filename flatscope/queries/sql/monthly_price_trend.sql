SELECT transaction_month, count(*) AS n, avg(resale_price) AS mean_price, avg(real_resale_price) AS mean_real_price
FROM stored_sales JOIN real_price_update USING (flat_id)
WHERE transaction_month IS NOT NULL
GROUP BY transaction_month
