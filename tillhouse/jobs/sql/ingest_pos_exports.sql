-- The accepted lines of the till exports.
-- uses: export_records
SELECT
    file_id,
    load_date,
    fields[list_position(header, 'transaction_id')] AS transaction_id,
    fields[list_position(header, 'store_id')] AS store_id,
    fields[list_position(header, 'product_id')] AS product_id,
    fields[list_position(header, 'quantity')] AS quantity,
    fields[list_position(header, 'unit_price')] AS unit_price,
    fields[list_position(header, 'discount_pct')] AS discount_pct,
    fields[list_position(header, 'total_amount')] AS total_amount,
    fields[list_position(header, 'payment_method')] AS payment_method,
    fields[list_position(header, 'transaction_ts')] AS transaction_ts,
    fields[list_position(header, 'customer_id')] AS customer_id
FROM export_records
WHERE source = 'store_sales' AND accepted
