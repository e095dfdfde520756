-- Till lines with typed values.
WITH numbers AS (
    SELECT
        *,
        try_cast(regexp_extract(
            COLUMNS(['quantity', 'unit_price', 'discount_pct', 'total_amount']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS "read_\0"
    FROM store_sales
), parsed AS (
    SELECT
        *,
        try_cast(trunc(read_quantity) AS INT) AS units,
        try_strptime(regexp_extract(transaction_ts, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS sold_at
    FROM numbers
)
SELECT
    nullif(transaction_id, '') AS transaction_id,
    nullif(store_id, '') AS store_id,
    nullif(product_id, '') AS product_id,
    units AS quantity,
    read_unit_price AS unit_price,
    read_discount_pct AS discount_pct,
    read_total_amount AS total_amount,
    nullif(payment_method, '') AS payment_method,
    sold_at AS transaction_ts,
    nullif(customer_id, '') AS customer_id,
    sold_at::DATE AS sale_date,
    'In-Store' AS channel,
    load_date,
    if(parsed.quantity <> '' AND units IS NULL, 1, 0)
        + if(parsed.unit_price <> '' AND read_unit_price IS NULL, 1, 0)
        + if(parsed.discount_pct <> '' AND read_discount_pct IS NULL, 1, 0)
        + if(parsed.total_amount <> '' AND read_total_amount IS NULL, 1, 0)
        + if(parsed.transaction_ts <> '' AND sold_at IS NULL, 1, 0) AS unreadable_fields
FROM parsed
