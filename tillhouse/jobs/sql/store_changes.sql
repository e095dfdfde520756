-- Each cleansed store snapshot against the one before it. Prefixing the ids with the load date keeps them apart.
-- uses: ingest_store_exports
WITH loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS step FROM ingest_store_exports GROUP BY load_date
), snapshots AS (
    WITH store_master AS (SELECT * REPLACE (load_date || store_id AS store_id) FROM ingest_store_exports)
    SELECT stores.* REPLACE (stores.store_id[11:] AS store_id), step
    FROM {{silver_store_master}} AS stores JOIN loads ON loads.load_date = stores.store_id[:10]::DATE
), states AS (
    SELECT * FROM snapshots
    UNION ALL
    SELECT *, 0 FROM {{silver_store_master}} WHERE store_id IS NOT NULL
), compared AS (
    SELECT
        coalesce(new.step, old.step + 1) AS step,
        coalesce(new.store_id, old.store_id) AS store_id,
        CASE WHEN old.step IS NULL THEN 'insert' WHEN new.step IS NULL THEN 'delete' ELSE 'update' END AS change,
        concat_ws(
            ',',
            if(old.store_name IS DISTINCT FROM new.store_name, 'store_name', NULL),
            if(old.region IS DISTINCT FROM new.region, 'region', NULL),
            if(old.country IS DISTINCT FROM new.country, 'country', NULL),
            if(old.store_type IS DISTINCT FROM new.store_type, 'store_type', NULL),
            if(old.opened_date IS DISTINCT FROM new.opened_date, 'opened_date', NULL)
        ) AS differing,
        old.region AS old_region,
        new.region AS new_region
    FROM states AS old FULL JOIN states AS new ON new.step = old.step + 1 AND new.store_id = old.store_id
)
SELECT load_date, store_id, change, if(change = 'update', differing, NULL) AS changed_columns, old_region, new_region
FROM compared JOIN loads USING (step)
WHERE differing <> '' OR change <> 'update'
