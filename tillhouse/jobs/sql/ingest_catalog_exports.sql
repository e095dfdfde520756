-- The accepted lines of the product snapshots.
-- uses: export_records
SELECT
    file_id,
    load_date,
    fields[list_position(header, 'product_id')] AS product_id,
    fields[list_position(header, 'product_name')] AS product_name,
    fields[list_position(header, 'category')] AS category,
    fields[list_position(header, 'sub_category')] AS sub_category,
    fields[list_position(header, 'unit_cost')] AS unit_cost,
    fields[list_position(header, 'unit_price')] AS unit_price,
    fields[list_position(header, 'supplier')] AS supplier,
    fields[list_position(header, 'launch_date')] AS launch_date
FROM export_records
WHERE source = 'product_catalog' AND accepted
