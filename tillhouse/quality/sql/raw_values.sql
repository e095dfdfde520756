-- One row per raw row and text column.
SELECT 'store_sales' AS dataset, load_date, column_name, value
FROM store_sales UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'online_sales', load_date, column_name, value
FROM online_sales UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'product_catalog', NULL, column_name, value
FROM product_catalog UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'store_master', NULL, column_name, value
FROM store_master UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
