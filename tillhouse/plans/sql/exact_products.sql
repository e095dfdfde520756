-- Totals per product in decimals.
-- uses: exact_product_sales
SELECT
    category,
    sub_category,
    product_id,
    product_name,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount) AS revenue,
    count(DISTINCT sale_id) AS num_orders,
    count(DISTINCT customer_id) AS unique_customers
FROM exact_product_sales
GROUP BY ALL
