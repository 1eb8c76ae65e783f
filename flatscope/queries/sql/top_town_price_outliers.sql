SELECT flat_id, town, price_per_sqm, if(price_per_sqm < q1, 'low', 'high') AS side
FROM stored_sales JOIN top_town_price_boxes USING (town)
WHERE price_per_sqm NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
