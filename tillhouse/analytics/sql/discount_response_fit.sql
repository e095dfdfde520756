-- The least-squares line of quantity on discount.
-- uses: silver_store_sales, silver_product_catalog
SELECT
    category,
    sub_category,
    count(*) AS num_lines,
    if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL) AS intercept,
    if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope
FROM silver_store_sales LEFT JOIN silver_product_catalog USING (product_id)
WHERE quantity IS NOT NULL AND discount_pct BETWEEN 0 AND 100
GROUP BY category, sub_category
