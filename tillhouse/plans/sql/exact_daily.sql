-- The daily report fact in decimals.
-- uses: exact_product_sales
SELECT
    sale_date,
    region,
    channel,
    count(DISTINCT sale_id) AS num_transactions,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount) AS gross_revenue,
    sum(cost) AS total_cost,
    round(gross_revenue - total_cost, 2) AS gross_margin,
    ((floor(gross_revenue * 200)::HUGEINT + num_transactions) // (2 * num_transactions))::BIGINT * 0.01
        AS avg_order_value
FROM exact_product_sales
GROUP BY sale_date, region, channel
