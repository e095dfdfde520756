-- Deliveries, accepted rows and rejects per source and load.
-- uses: export_records, order_pages, ingest_order_pages
WITH counted (source, load_date, kind) AS (
    SELECT 'store_sales', load_date, 'delivery' FROM pos_export_files
    UNION ALL SELECT 'online_sales', load_date, 'delivery' FROM order_api_pages
    UNION ALL SELECT 'product_catalog', load_date, 'delivery' FROM catalog_export_files
    UNION ALL SELECT 'store_master', load_date, 'delivery' FROM store_export_files
    UNION ALL SELECT source, load_date, if(accepted, 'row', 'reject') FROM export_records
    UNION ALL SELECT 'online_sales', load_date, 'row' FROM ingest_order_pages
    UNION ALL SELECT 'online_sales', load_date, 'reject' FROM order_pages WHERE orders IS NULL
)
SELECT
    source,
    load_date,
    count(*) FILTER (kind = 'delivery') AS deliveries,
    count(*) FILTER (kind = 'row') AS rows_landed,
    count(*) FILTER (kind = 'reject') AS rejects
FROM counted
GROUP BY ALL
