-- Every version of each sale. Prefixing the ids with the load date lets one pass cleanse each load alone.
-- uses: ingest_pos_exports, ingest_order_pages
WITH pending AS (
    WITH store_sales AS (
        SELECT * REPLACE (load_date || transaction_id AS transaction_id) FROM ingest_pos_exports
    ), online_sales AS (
        SELECT * REPLACE (load_date || order_id AS order_id) FROM ingest_order_pages
    )
    SELECT * REPLACE (sales.sale_id[11:] AS sale_id), sales.sale_id[:10]::DATE AS last_load_date
    FROM {{sales_unified}} AS sales
)
SELECT * FROM pending
UNION ALL
SELECT *, NULL FROM {{sales_unified}}
