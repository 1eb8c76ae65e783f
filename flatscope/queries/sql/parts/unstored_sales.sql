-- The backfilled sales that are not among the stored ones.
SELECT * FROM backfilled_sales NATURAL ANTI JOIN stored_sale_keys
