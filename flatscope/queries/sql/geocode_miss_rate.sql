SELECT count(*) AS n, count(*) FILTER (latitude IS NULL) AS n_unmatched,
       100 * n_unmatched / nullif(n, 0) AS percent_unmatched
FROM geocoded_sales
