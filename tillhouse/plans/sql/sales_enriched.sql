-- The sales fact with product attributes and line cost.
-- uses: exact_product_sales
SELECT * EXCLUDE (amount, year_month, cost), cost::DOUBLE AS line_cost
FROM exact_product_sales
