-- The silver sales of both channels in one shape, before those without a usable region are dropped.
-- uses: silver_store_sales, silver_online_sales, silver_store_master
WITH both_channels AS (
    SELECT
        transaction_id AS sale_id, store_id, product_id, quantity, unit_price, total_amount, sale_date, channel,
        NULL::VARCHAR AS sub_channel, customer_id, region
    FROM silver_store_sales LEFT JOIN silver_store_master USING (store_id)
    UNION ALL
    SELECT
        order_id, NULL, product_id, quantity, unit_price, order_total, sale_date, 'Online', channel, customer_id,
        shipping_region
    FROM silver_online_sales
)
SELECT *, coalesce(trim(region, ' ') <> '' AND region <> 'NaN', false) AS has_region
FROM both_channels
