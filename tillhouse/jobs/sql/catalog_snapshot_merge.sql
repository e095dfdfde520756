-- Each cleansed snapshot against the one before it. Prefixing the ids with the load date keeps them apart.
-- uses: ingest_catalog_exports
WITH loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS step FROM ingest_catalog_exports GROUP BY load_date
), snapshots AS (
    WITH product_catalog AS (SELECT * REPLACE (load_date || product_id AS product_id) FROM ingest_catalog_exports)
    SELECT products.* REPLACE (products.product_id[11:] AS product_id), step
    FROM {{silver_product_catalog}} AS products JOIN loads ON loads.load_date = products.product_id[:10]::DATE
), states AS (
    SELECT * FROM snapshots
    UNION ALL
    SELECT *, 0 FROM {{silver_product_catalog}} WHERE product_id IS NOT NULL
), compared AS (
    SELECT
        coalesce(new.step, old.step + 1) AS step,
        coalesce(new.product_id, old.product_id) AS product_id,
        CASE WHEN old.step IS NULL THEN 'insert' WHEN new.step IS NULL THEN 'delete' ELSE 'update' END AS change,
        concat_ws(
            ',',
            if(old.product_name IS DISTINCT FROM new.product_name, 'product_name', NULL),
            if(old.category IS DISTINCT FROM new.category, 'category', NULL),
            if(old.sub_category IS DISTINCT FROM new.sub_category, 'sub_category', NULL),
            if(old.unit_cost IS DISTINCT FROM new.unit_cost, 'unit_cost', NULL),
            if(old.unit_price IS DISTINCT FROM new.unit_price, 'unit_price', NULL),
            if(old.supplier IS DISTINCT FROM new.supplier, 'supplier', NULL),
            if(old.launch_date IS DISTINCT FROM new.launch_date, 'launch_date', NULL)
        ) AS differing,
        old.unit_price AS old_unit_price,
        new.unit_price AS new_unit_price
    FROM states AS old FULL JOIN states AS new ON new.step = old.step + 1 AND new.product_id = old.product_id
)
SELECT
    load_date, product_id, change, if(change = 'update', differing, NULL) AS changed_columns, old_unit_price,
    new_unit_price
FROM compared JOIN loads USING (step)
WHERE differing <> ''
