-- The stream ends with the table that the batch job builds.
-- uses: sales_performance_daily
SELECT * FROM sales_performance_daily
