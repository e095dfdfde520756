-- Every till line after repair, with the rule it breaks and its place among the valid lines of its id.
-- uses: typed_store_sales
WITH repaired AS (
    SELECT * REPLACE (
        coalesce(
            total_amount,
            round(quantity * unit_price::DECIMAL(20, 9) * (100 - discount_pct::DECIMAL(20, 9)) * 0.01, 2)::DOUBLE
        ) AS total_amount
    )
    FROM typed_store_sales
), judged AS (
    SELECT
        *,
        CASE
            WHEN transaction_id IS NULL THEN 'missing_key'
            WHEN quantity <= 0 THEN 'quantity_not_positive'
            WHEN total_amount IS NULL OR total_amount < 0 THEN 'amount_invalid'
            WHEN transaction_ts IS NULL THEN 'bad_timestamp'
            WHEN store_id IS NULL OR store_id = 'STR-9999' THEN 'orphan_store'
        END AS broken_rule
    FROM repaired
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY transaction_id, broken_rule
        ORDER BY transaction_ts, store_id, product_id, quantity, unit_price, discount_pct, total_amount,
            payment_method, customer_id
    ) AS place
FROM judged
