SELECT DISTINCT *
FROM (SELECT * EXCLUDE (file_id, remaining_lease) FROM resale_csv_scan) NATURAL ANTI JOIN stored_sale_keys
WHERE COLUMNS(*) IS NOT NULL AND regexp_full_match(transaction_month, '[0-9]{4}-(0[1-9]|1[0-2])')
