-- From the totals as sent, over repairs and rejections, to the revenue of the sales fact.
-- uses: store_sales_outcomes, online_sales_outcomes, conformed_sales
WITH outcomes AS (
    SELECT 'store_sales' AS dataset, total_amount AS amount, broken_rule, place FROM store_sales_outcomes
    UNION ALL
    SELECT 'online_sales', order_total, broken_rule, place FROM online_sales_outcomes
), steps (dataset, step, amount, sign) AS (
    SELECT
        'store_sales',
        if(total_amount IS NULL, 'total_missing', 'total_sent'),
        coalesce(
            total_amount,
            round(quantity * unit_price::DECIMAL(20, 9) * (100 - discount_pct::DECIMAL(20, 9)) * 0.01, 2)::DOUBLE
        ),
        1
    FROM typed_store_sales
    UNION ALL
    SELECT 'online_sales', if(order_total IS NULL, 'total_missing', 'total_sent'), order_total, 1
    FROM online_sales_outcomes
    UNION ALL
    SELECT dataset, coalesce(broken_rule, 'duplicate_key'), amount, -1
    FROM outcomes
    WHERE broken_rule IS NOT NULL OR place > 1
    UNION ALL
    SELECT
        if(channel = 'Online', 'online_sales', 'store_sales'),
        if(has_region, 'reported', 'region_guard'),
        total_amount,
        if(has_region, 1, -1)
    FROM conformed_sales
)
SELECT
    dataset,
    step,
    sum(sign)::BIGINT AS row_count,
    coalesce(sum(amount::VARCHAR::DECIMAL(27, 9) * sign), 0)::DOUBLE AS amount
FROM steps
GROUP BY dataset, step
