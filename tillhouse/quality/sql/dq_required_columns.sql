-- The required columns that each till export lacks.
-- uses: export_lines
WITH lacking AS (
    SELECT
        files.*,
        [
            name
            FOR name IN ['transaction_id', 'store_id', 'product_id', 'quantity', 'total_amount', 'transaction_ts']
            IF list_contains(headers.fields, name) IS NOT TRUE
        ] AS missing
    FROM export_files AS files
    LEFT JOIN (SELECT * FROM export_lines WHERE line_number = 1) AS headers USING (source, file_id)
    WHERE source = 'store_sales'
)
SELECT
    file_id,
    load_date,
    file_path,
    if(len(missing) = 0, 'PASSED', 'FAILED') AS status,
    6::BIGINT AS records_checked,
    len(missing) AS records_failed,
    coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM lacking
