-- Returns per category and shop front.
-- uses: silver_online_sales, silver_product_catalog
SELECT
    category,
    channel AS sub_channel,
    count(*) AS num_orders,
    count(*) FILTER (is_returned IN (0, 1)) AS flagged_orders,
    count(*) FILTER (is_returned = 1) AS returned_orders,
    if(flagged_orders > 0, returned_orders / flagged_orders, 0) AS return_rate,
    sum(order_total::DECIMAL(27, 9))::DOUBLE AS gross_revenue,
    sum(if(is_returned = 1, 0, order_total)::DECIMAL(27, 9))::DOUBLE AS net_revenue
FROM silver_online_sales LEFT JOIN silver_product_catalog USING (product_id)
GROUP BY category, channel
