-- Revenue and margin per category and discount level.
-- uses: silver_store_sales, silver_product_catalog
WITH lines AS (
    SELECT category, discount_pct, total_amount::DECIMAL(27, 9) AS amount, quantity * unit_cost::DECIMAL(27, 9) AS cost
    FROM silver_store_sales LEFT JOIN silver_product_catalog USING (product_id)
)
SELECT
    category,
    discount_pct,
    count(*) AS num_lines,
    sum(amount)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (cost IS NOT NULL), 0)::DOUBLE AS costed_revenue,
    coalesce(sum(amount - cost), 0)::DOUBLE AS gross_margin,
    if(costed_revenue > 0, gross_margin / costed_revenue, 0) AS gross_margin_pct
FROM lines
GROUP BY category, discount_pct
