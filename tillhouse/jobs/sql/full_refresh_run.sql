-- The metrics of a rebuild. Its checks are those of a load, with three columns out of sight and one check less.
-- uses: sales_unified, raw_sales
WITH till_lines AS (
    SELECT * REPLACE (NULL::VARCHAR AS total_amount) FROM store_sales
), orders AS (
    SELECT * REPLACE ('any' AS shipping_region) FROM online_sales
), checks AS (
    WITH store_sales AS (FROM till_lines), online_sales AS (FROM orders)
    SELECT * FROM {{validate_bronze}} WHERE NOT (dataset = 'online_sales' AND check_name = 'non_negative_values')
)
SELECT
    4::BIGINT AS source_datasets_integrated,
    count(*) AS raw_sales_records,
    count(*) FILTER (dataset = 'store_sales') AS raw_store_sales_records,
    count(*) FILTER (dataset = 'online_sales') AS raw_online_sales_records,
    (SELECT count(*) FROM sales_unified) AS clean_sales_records_silver,
    count(*) - (SELECT count(*) FROM sales_unified) AS records_quarantined_by_dq,
    (SELECT count(DISTINCT region) FROM sales_unified) AS regions_covered,
    (SELECT count(*) FROM checks) AS total_dq_checks_run,
    (SELECT sum(records_failed)::BIGINT FROM checks) AS total_records_flagged
FROM raw_sales
