-- Every day from the first sale to the last.
-- uses: sales_unified
WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM sales_unified
)
SELECT
    calendar_date,
    year(calendar_date)::INT AS year,
    month(calendar_date)::INT AS month,
    strftime(calendar_date, '%Y-%m') AS year_month
FROM days
