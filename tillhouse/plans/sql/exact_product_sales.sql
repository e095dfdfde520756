-- Exact sales with product attributes and the decimal cost of each line.
-- uses: exact_sales, silver_product_catalog
SELECT
    sales.*, product_name, category, sub_category, unit_cost, quantity * unit_cost::VARCHAR::DECIMAL(27, 9) AS cost
FROM exact_sales AS sales LEFT JOIN silver_product_catalog USING (product_id)
