-- Accepted and rejected lines of each till export.
-- uses: export_records
SELECT
    file_id,
    files.load_date,
    file_path,
    count(*) FILTER (accepted) AS rows_landed,
    count(*) FILTER (NOT accepted) AS rejects
FROM export_files AS files LEFT JOIN export_records USING (source, file_id)
WHERE source = 'store_sales'
GROUP BY ALL
