-- The orders of the accepted pages.
-- uses: order_pages
SELECT
    page_id,
    load_date,
    nullif(json_extract_string(element, '$.order_id'), '') AS order_id,
    nullif(json_extract_string(element, '$.product_id'), '') AS product_id,
    nullif(json_extract_string(element, '$.quantity'), '') AS quantity,
    nullif(json_extract_string(element, '$.unit_price'), '') AS unit_price,
    nullif(json_extract_string(element, '$.shipping_region'), '') AS shipping_region,
    nullif(json_extract_string(element, '$.channel'), '') AS channel,
    nullif(json_extract_string(element, '$.order_total'), '') AS order_total,
    nullif(json_extract_string(element, '$.order_ts'), '') AS order_ts,
    nullif(json_extract_string(element, '$.customer_id'), '') AS customer_id,
    nullif(json_extract_string(element, '$.is_returned'), '') AS is_returned
FROM (SELECT page_id, load_date, unnest(orders) AS element FROM order_pages)
WHERE json_type(element) = 'OBJECT'
