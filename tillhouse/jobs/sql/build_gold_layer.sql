-- Rows and revenue of the six gold tables.
-- uses: exact_daily, sales_performance_monthly, exact_products, category_trends_monthly, exact_regions
-- uses: regional_channel_mix
WITH counted (table_name, row_count) AS (
    SELECT 'sales_performance_daily', count(*) FROM exact_daily
    UNION ALL SELECT 'sales_performance_monthly', count(*) FROM sales_performance_monthly
    UNION ALL SELECT 'product_trends', count(*) FROM exact_products
    UNION ALL SELECT 'category_trends_monthly', count(*) FROM category_trends_monthly
    UNION ALL SELECT 'regional_insights', count(*) FROM exact_regions
    UNION ALL SELECT 'regional_channel_mix', count(*) FROM regional_channel_mix
)
SELECT *, (SELECT coalesce(sum(amount), 0)::DOUBLE FROM exact_sales) AS revenue FROM counted
