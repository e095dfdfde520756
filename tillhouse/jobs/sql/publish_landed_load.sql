-- Each load's bronze rows, and the silver and gold rows of the latest load that has passed by then. Prefixing the
-- ids with the load date keeps the loads apart.
-- uses: delivered_load_checks
WITH counted (of_load, layer, table_name, held, amount) AS (
    WITH store_sales AS (
        SELECT * REPLACE (
            load_date || transaction_id AS transaction_id, load_date || nullif(store_id, 'STR-9999') AS store_id
        )
        FROM ingest_pos_exports
    ), online_sales AS (
        SELECT * REPLACE (load_date || order_id AS order_id) FROM ingest_order_pages
    ), product_catalog AS (
        SELECT * REPLACE (concat(load_date, product_id) AS product_id) FROM ingest_catalog_exports
    ), store_master AS (
        SELECT * REPLACE (concat(load_date, store_id) AS store_id) FROM ingest_store_exports
    ), products AS (
        FROM {{silver_product_catalog}}
    ), fact AS (
        SELECT sale_id[:10]::DATE AS of_load, sales.*, category
        FROM {{exact_sales}} AS sales LEFT JOIN products ON products.product_id = sale_id[:10] || sales.product_id
    )
    SELECT load_date, 'bronze', 'store_sales', count(*), NULL FROM store_sales GROUP BY 1
    UNION ALL SELECT load_date, 'bronze', 'online_sales', count(*), NULL FROM online_sales GROUP BY 1
    UNION ALL SELECT load_date, 'bronze', 'product_catalog', count(*), NULL FROM product_catalog GROUP BY 1
    UNION ALL SELECT load_date, 'bronze', 'store_master', count(*), NULL FROM store_master GROUP BY 1
    UNION ALL
    SELECT transaction_id[:10]::DATE, 'silver', 'store_sales', count(*), NULL FROM {{silver_store_sales}} GROUP BY 1
    UNION ALL SELECT order_id[:10]::DATE, 'silver', 'online_sales', count(*), NULL FROM {{silver_online_sales}} GROUP BY 1
    UNION ALL SELECT product_id[:10]::DATE, 'silver', 'product_catalog', count(*), NULL FROM products GROUP BY 1
    UNION ALL SELECT store_id[:10]::DATE, 'silver', 'store_master', count(*), NULL FROM {{silver_store_master}} GROUP BY 1
    UNION ALL SELECT of_load, 'silver', 'sales_unified', count(*), NULL FROM fact GROUP BY 1
    UNION ALL
    SELECT of_load, 'gold', report.key, count(DISTINCT report.value), sum(amount)
    FROM (
        SELECT of_load, amount, unnest(map_entries(MAP {
            'sales_performance_daily': [sale_date::VARCHAR, region, channel],
            'sales_performance_monthly': [year_month, region, channel],
            'product_trends': [product_id],
            'category_trends_monthly': [year_month, category],
            'regional_insights': [region],
            'regional_channel_mix': [region, channel]
        })) AS report
        FROM fact
    )
    GROUP BY of_load, report.key
), layers (layer, names) AS (
    VALUES
        ('bronze', ['store_sales', 'online_sales', 'product_catalog', 'store_master']),
        ('silver', ['store_sales', 'online_sales', 'product_catalog', 'store_master', 'sales_unified']),
        ('gold', [
            'sales_performance_daily', 'sales_performance_monthly', 'product_trends', 'category_trends_monthly',
            'regional_insights', 'regional_channel_mix'
        ])
), runs AS (
    SELECT *, max(load_date) FILTER (passed) OVER (ORDER BY load_date) AS published FROM delivered_load_checks
), expected AS (
    SELECT *, unnest(names) AS table_name, if(layer = 'bronze', load_date, published) AS of_load FROM runs, layers
)
SELECT
    load_date,
    layer,
    table_name,
    if(passed, 'PASSED', 'FAILED') AS verdict,
    coalesce(blocking, '') AS blocking_checks,
    coalesce(held, 0) AS row_count,
    if(layer = 'gold', coalesce(amount, 0), NULL)::DOUBLE AS revenue
FROM expected LEFT JOIN counted USING (of_load, layer, table_name)
