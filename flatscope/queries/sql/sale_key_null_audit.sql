WITH landed AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id, dataset_id, landed_at, remaining_lease, reason)))
    FROM landed_sales
),
stored AS (
    SELECT count(*) AS n_rows,
           count(COLUMNS(* EXCLUDE (flat_id, remaining_lease, postal, latitude, longitude, price_per_sqm)))
    FROM stored_sales
)
SELECT 'resale_rows' AS table_name, column_name, n_rows, n_rows - n_filled AS n_missing
FROM landed UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
UNION ALL
SELECT 'flats', column_name, n_rows, n_rows - n_filled
FROM stored UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
