-- Totals of the enriched sales under the landed masters, and under the latest snapshots.
-- uses: ingest_catalog_exports, ingest_store_exports
WITH latest_products AS (
    FROM ingest_catalog_exports WHERE load_date = (SELECT max(load_date) FROM ingest_catalog_exports)
    UNION ALL BY NAME
    FROM product_catalog WHERE NOT EXISTS (FROM ingest_catalog_exports)
), latest_stores AS (
    FROM ingest_store_exports WHERE load_date = (SELECT max(load_date) FROM ingest_store_exports)
    UNION ALL BY NAME
    FROM store_master WHERE NOT EXISTS (FROM ingest_store_exports)
), restated AS (
    WITH product_catalog AS (FROM latest_products), store_master AS (FROM latest_stores)
    FROM {{exact_product_sales}}
), both_sides AS (
    SELECT *, false AS is_new FROM {{exact_product_sales}}
    UNION ALL
    SELECT *, true FROM restated
)
SELECT
    year_month,
    region,
    category,
    count(*) FILTER (NOT is_new) AS old_sales,
    count(*) FILTER (is_new) AS new_sales,
    coalesce(sum(amount) FILTER (NOT is_new), 0)::DOUBLE AS old_revenue,
    coalesce(sum(amount) FILTER (is_new), 0)::DOUBLE AS new_revenue,
    coalesce(sum(cost) FILTER (NOT is_new), 0)::DOUBLE AS old_cost,
    coalesce(sum(cost) FILTER (is_new), 0)::DOUBLE AS new_cost
FROM both_sides
GROUP BY ALL
