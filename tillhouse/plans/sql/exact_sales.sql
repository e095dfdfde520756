-- The sales fact with its amount as a decimal and its month.
-- uses: sales_unified
SELECT *, total_amount::VARCHAR::DECIMAL(27, 9) AS amount, strftime(sale_date, '%Y-%m') AS year_month
FROM sales_unified
