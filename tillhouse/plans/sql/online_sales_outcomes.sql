-- Every web order, typed, with the rule it breaks and its place among the valid orders of its id.
WITH numbers AS (
    SELECT
        *,
        try_cast(regexp_extract(
            COLUMNS(['quantity', 'unit_price', 'order_total', 'is_returned']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS "read_\0",
        try_strptime(regexp_extract(order_ts, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS sold_at
    FROM online_sales
), typed AS (
    SELECT
        nullif(order_id, '') AS order_id,
        nullif(product_id, '') AS product_id,
        try_cast(trunc(read_quantity) AS INT) AS quantity,
        read_unit_price AS unit_price,
        nullif(shipping_region, '') AS shipping_region,
        nullif(channel, '') AS channel,
        read_order_total AS order_total,
        sold_at AS order_ts,
        nullif(customer_id, '') AS customer_id,
        try_cast(trunc(read_is_returned) AS INT) AS is_returned,
        sold_at::DATE AS sale_date,
        load_date
    FROM numbers
), judged AS (
    SELECT
        *,
        CASE
            WHEN order_id IS NULL THEN 'missing_key'
            WHEN shipping_region IS NULL OR trim(shipping_region, ' ') = '' THEN 'missing_region'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_not_positive'
            WHEN order_total IS NULL OR order_total < 0 THEN 'amount_invalid'
            WHEN product_id IS NULL OR product_id = 'PRD-999999' THEN 'orphan_product'
        END AS broken_rule
    FROM typed
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY order_id, broken_rule
        ORDER BY order_ts, product_id, quantity, unit_price, shipping_region, channel, order_total, customer_id,
            is_returned
    ) AS place
FROM judged
