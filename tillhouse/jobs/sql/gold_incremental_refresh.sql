-- The difference between the daily fact and a full rebuild of it from the merged sales.
-- uses: exact_daily, sales_unified_upsert
WITH rebuilt AS (
    SELECT
        sale_date,
        region,
        channel,
        count(DISTINCT sale_id) AS num_transactions,
        sum(quantity)::BIGINT AS units_sold,
        sum(total_amount::VARCHAR::DECIMAL(27, 9)) AS gross_revenue,
        sum(quantity * unit_cost::VARCHAR::DECIMAL(27, 9)) AS total_cost
    FROM sales_unified_upsert LEFT JOIN silver_product_catalog USING (product_id)
    GROUP BY ALL
)
SELECT
    coalesce(new.sale_date, old.sale_date) AS sale_date,
    coalesce(new.region, old.region) AS region,
    coalesce(new.channel, old.channel) AS channel,
    new.num_transactions,
    new.units_sold,
    new.gross_revenue::DOUBLE AS gross_revenue,
    new.total_cost::DOUBLE AS total_cost,
    round(new.gross_revenue - new.total_cost, 2)::DOUBLE AS gross_margin,
    (floor(new.gross_revenue * 200)::HUGEINT + new.num_transactions) // (2 * new.num_transactions) / 100
        AS avg_order_value,
    old.gross_revenue::DOUBLE AS previous_revenue,
    CASE WHEN old.region IS NULL THEN 'added' WHEN new.region IS NULL THEN 'removed' ELSE 'restated' END AS change
FROM rebuilt AS new
FULL JOIN exact_daily AS old
    ON new.sale_date IS NOT DISTINCT FROM old.sale_date AND new.region = old.region AND new.channel = old.channel
WHERE new.num_transactions IS DISTINCT FROM old.num_transactions
    OR new.units_sold IS DISTINCT FROM old.units_sold
    OR new.gross_revenue IS DISTINCT FROM old.gross_revenue
    OR new.total_cost IS DISTINCT FROM old.total_cost
