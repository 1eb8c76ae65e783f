-- Keys are compared as lists of texts; adding 0 first makes -0.0 the same as 0.0.
WITH keyed AS (
    SELECT 'resale_rows' AS table_name,
           [month, town, flat_type, block, street_name, storey_range, (floor_area_sqm + 0.0)::TEXT, flat_model,
            lease_commence_date, (resale_price + 0.0)::TEXT] AS natural_key
    FROM landed_sales
    UNION ALL
    SELECT 'flats',
           [transaction_month::TEXT, town, flat_type, block, street_name, storey_range, (floor_area_sqm + 0.0)::TEXT,
            flat_model, lease_commence_date, (resale_price + 0.0)::TEXT]
    FROM stored_sales
    UNION ALL
    SELECT 'school_rows', [school_name] FROM school_rows
    UNION ALL
    SELECT 'supermarket_rows', [premise_address] FROM supermarket_rows
    UNION ALL
    SELECT 'amenities', [kind, if(kind = 'supermarket', premise_address, name)]
    FROM amenities
    WHERE kind IN ('mrt', 'school', 'park', 'supermarket')
),
counted AS (
    SELECT table_name, count(*) AS copies
    FROM keyed
    WHERE list_count(natural_key) = len(natural_key)
    GROUP BY table_name, natural_key
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(copies) AS n_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_copies
FROM (SELECT unnest(['resale_rows', 'flats', 'school_rows', 'supermarket_rows', 'amenities']) AS table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
