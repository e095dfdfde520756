-- Raw and clean rows of the five silver tables.
-- uses: sales_unified, silver_product_catalog, raw_sales
WITH counted (table_name, raw_rows, clean_rows) AS (
    SELECT 'store_sales', count(*), (SELECT count(*) FROM silver_store_sales) FROM store_sales
    UNION ALL SELECT 'online_sales', count(*), (SELECT count(*) FROM silver_online_sales) FROM online_sales
    UNION ALL SELECT 'product_catalog', count(*), (SELECT count(*) FROM silver_product_catalog) FROM product_catalog
    UNION ALL SELECT 'store_master', count(*), (SELECT count(*) FROM silver_store_master) FROM store_master
    UNION ALL SELECT 'sales_unified', count(*), (SELECT count(*) FROM sales_unified) FROM raw_sales
)
SELECT *, raw_rows - clean_rows AS rows_dropped FROM counted
