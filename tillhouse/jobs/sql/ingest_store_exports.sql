-- The accepted lines of the store snapshots.
-- uses: export_records
SELECT
    file_id,
    load_date,
    fields[list_position(header, 'store_id')] AS store_id,
    fields[list_position(header, 'store_name')] AS store_name,
    fields[list_position(header, 'region')] AS region,
    fields[list_position(header, 'country')] AS country,
    fields[list_position(header, 'store_type')] AS store_type,
    fields[list_position(header, 'opened_date')] AS opened_date
FROM export_records
WHERE source = 'store_master' AND accepted
