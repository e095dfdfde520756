-- Daily totals with the mean of the last seven trading days.
-- uses: exact_sales
SELECT
    sale_date,
    sum(amount)::DOUBLE AS gross_revenue,
    count(*) AS num_transactions,
    (avg(sum(amount)) OVER (ORDER BY sale_date ROWS 6 PRECEDING))::DOUBLE AS smoothed_revenue
FROM exact_sales
WHERE sale_date IS NOT NULL
GROUP BY sale_date
