-- The order pages, with their array of orders or null if they are rejected.
WITH valid AS (
    SELECT page_id, load_date, json_extract(if(json_valid(body), body, '{}'), '$.orders') AS orders FROM order_api_pages
)
SELECT page_id, load_date, if(json_type(orders) = 'ARRAY', json_extract(orders, '$[*]'), NULL) AS orders
FROM valid
