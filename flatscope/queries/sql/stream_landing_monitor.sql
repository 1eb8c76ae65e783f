WITH landings AS (
    SELECT DISTINCT row_id, landed_at::DATE AS landing_day, dataset_id,
           CASE WHEN regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
                THEN date_diff('month', (month || '-01')::DATE, landed_at::DATE)
           END AS months_ago
    FROM resale_rows
)
SELECT landing_day, dataset_id, count(*) AS n_rows,
       count(*) FILTER (months_ago IS NULL) AS n_bad_month,
       count(*) FILTER (months_ago IN (0, 1)) AS n_in_window,
       count(*) FILTER (months_ago > 1) AS n_late,
       count(*) FILTER (months_ago < 0) AS n_future
FROM landings
GROUP BY landing_day, dataset_id
