-- The cleansed orders of all pages, per hour and region.
-- uses: ingest_order_pages
WITH online_sales AS (FROM ingest_order_pages)
SELECT
    date_trunc('hour', order_ts) AS hour_start,
    shipping_region AS region,
    count(*) AS num_orders,
    sum(quantity)::BIGINT AS units_sold,
    sum(order_total::DECIMAL(27, 9))::DOUBLE AS revenue
FROM {{silver_online_sales}}
WHERE order_ts IS NOT NULL AND shipping_region <> 'NaN'
GROUP BY ALL
