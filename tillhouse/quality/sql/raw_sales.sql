-- The raw rows of both sales feeds: key, amount, time and all ten texts.
SELECT
    'store_sales' AS dataset,
    transaction_id AS record_key,
    total_amount AS amount,
    transaction_ts AS raw_ts,
    [
        transaction_id, store_id, product_id, quantity, unit_price, discount_pct, total_amount, payment_method,
        transaction_ts, customer_id
    ] AS texts,
    load_date
FROM store_sales
UNION ALL
SELECT
    'online_sales',
    order_id,
    order_total,
    order_ts,
    [
        order_id, product_id, quantity, unit_price, shipping_region, channel, order_total, order_ts, customer_id,
        is_returned
    ],
    load_date
FROM online_sales
