-- Missing and distinct values of every raw column.
-- uses: raw_values
WITH listed AS (
    SELECT table_name AS dataset, column_name
    FROM information_schema.columns
    WHERE table_name IN ('store_sales', 'online_sales', 'product_catalog', 'store_master')
        AND column_name <> 'load_date'
)
SELECT
    dataset,
    column_name,
    count(raw_values.dataset) AS records_checked,
    records_checked - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) FILTER (trim(value, ' ') <> '') AS distinct_values,
    CASE
        WHEN null_count + blank_count = 0 THEN 'PASSED'
        WHEN (null_count + blank_count) * 50 < records_checked THEN 'WARNING'
        ELSE 'FAILED'
    END AS status
FROM listed LEFT JOIN raw_values USING (dataset, column_name)
GROUP BY dataset, column_name
