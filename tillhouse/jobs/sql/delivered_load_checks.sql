-- The checks of each delivered load. Prefixing every id with its load date keeps the loads apart, so that one
-- pass treats each load as if it were alone. Blank ids and placeholders are kept where a rule looks for them.
-- uses: ingest_pos_exports, ingest_order_pages, ingest_catalog_exports, ingest_store_exports
WITH loads AS (
    SELECT load_date FROM pos_export_files
    UNION SELECT load_date FROM order_api_pages
    UNION SELECT load_date FROM catalog_export_files
    UNION SELECT load_date FROM store_export_files
), checks AS (
    WITH store_sales AS (
        SELECT * REPLACE (
            if(trim(store_id, ' ') = '', store_id, load_date || store_id) AS store_id,
            if(trim(product_id, ' ') = '', product_id, load_date || product_id) AS product_id
        )
        FROM ingest_pos_exports
    ), online_sales AS (
        SELECT * REPLACE (if(trim(product_id, ' ') = '', product_id, load_date || product_id) AS product_id)
        FROM ingest_order_pages
    ), product_catalog AS (
        SELECT load_date || product_id AS product_id FROM ingest_catalog_exports
    ), store_master AS (
        SELECT load_date || store_id AS store_id FROM ingest_store_exports
    )
    SELECT
        load_date,
        sum(records_checked) FILTER (check_name = 'duplicate_primary_key') AS raw_rows,
        count(*) FILTER (status = 'WARNING') AS warnings,
        count(*) FILTER (status = 'FAILED') AS failures,
        string_agg(dataset || '.' || check_name, ',' ORDER BY dataset, check_name) FILTER (status = 'FAILED') AS blocking
    FROM {{dq_log_by_load}}
    GROUP BY load_date
)
SELECT *, coalesce(failures, 0) = 0 AS passed FROM loads LEFT JOIN checks USING (load_date)
