-- The ten best and worst days in the slicer's range.
-- uses: exact_sales
WITH days AS (
    SELECT sale_date, sum(amount) AS revenue
    FROM exact_sales
    WHERE sale_date BETWEEN '2024-10-15' AND '2025-03-31'
    GROUP BY sale_date
), placed AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY revenue DESC, sale_date) AS place, * FROM days
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY revenue, sale_date), * FROM days
)
SELECT side, place::INT AS position, sale_date, revenue::DOUBLE AS total_revenue FROM placed WHERE place <= 10
