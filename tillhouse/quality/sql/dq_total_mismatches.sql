-- Silver sales whose total is more than a cent from quantity times price, less the discount.
-- uses: silver_store_sales, silver_online_sales
WITH sales AS (
    SELECT channel, transaction_id AS sale_id, sale_date, product_id, quantity, unit_price, discount_pct, total_amount
    FROM silver_store_sales
    UNION ALL
    SELECT 'Online', order_id, sale_date, product_id, quantity, unit_price, 0, order_total FROM silver_online_sales
), compared AS (
    SELECT
        *,
        round(quantity * unit_price::DECIMAL(20, 9) * (100 - discount_pct::DECIMAL(20, 9)) * 0.01, 2) AS expected,
        total_amount::VARCHAR::DECIMAL(27, 9) - expected AS gap
    FROM sales
)
SELECT * EXCLUDE (expected, gap), expected::DOUBLE AS expected_amount, gap::DOUBLE AS difference
FROM compared
WHERE abs(gap) > 0.01
