-- The data lines and pages that are set aside, each with its origin.
-- uses: export_records, export_files, order_pages
SELECT
    source,
    load_date,
    file_id AS delivery_id,
    file_path,
    (line_number - 1)::INT AS data_line,
    if(header IS NULL, 'broken_header', 'broken_quotes') AS reason,
    text
FROM export_records JOIN export_files USING (source, file_id, load_date)
WHERE NOT accepted
UNION ALL
SELECT 'online_sales', load_date, page_id, NULL, NULL, 'broken_page', body
FROM order_pages JOIN order_api_pages USING (page_id, load_date)
WHERE orders IS NULL
