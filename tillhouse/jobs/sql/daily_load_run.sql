-- The outcome of each delivered load. Prefixing the ids with the load date keeps the loads apart.
-- uses: delivered_load_checks
WITH figures AS (
    WITH store_sales AS (
        SELECT * REPLACE (
            load_date || transaction_id AS transaction_id, load_date || nullif(store_id, 'STR-9999') AS store_id
        )
        FROM ingest_pos_exports
    ), online_sales AS (
        SELECT * REPLACE (load_date || order_id AS order_id) FROM ingest_order_pages
    ), store_master AS (
        SELECT * REPLACE (load_date || store_id AS store_id) FROM ingest_store_exports
    )
    SELECT
        sale_id[:10]::DATE AS load_date,
        count(*) AS sales,
        sum(amount) AS revenue,
        count(DISTINCT region) AS regions,
        count(DISTINCT coalesce(product_id, '')) AS products
    FROM {{exact_sales}}
    GROUP BY ALL
)
SELECT
    load_date,
    if(passed, 'PASSED', 'FAILED') AS status,
    coalesce(raw_rows, 0)::BIGINT AS raw_sales_records,
    coalesce(warnings, 0) AS checks_warning,
    coalesce(failures, 0) AS checks_failed,
    if(passed, coalesce(sales, 0), NULL) AS clean_sales_records,
    if(passed, coalesce(revenue, 0), NULL)::DOUBLE AS gross_revenue,
    if(passed, coalesce(regions, 0), NULL) AS regions_covered,
    if(passed, coalesce(products, 0), NULL) AS products_sold,
    max(load_date) FILTER (passed) OVER (ORDER BY load_date) AS published_load_date
FROM delivered_load_checks LEFT JOIN figures USING (load_date)
