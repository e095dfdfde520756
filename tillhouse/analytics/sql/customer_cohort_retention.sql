-- Active customers by month of first purchase and months since.
-- uses: exact_sales
WITH dated AS (
    SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_sale
    FROM exact_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), cells AS (
    SELECT
        strftime(first_sale, '%Y-%m') AS cohort_month,
        date_diff('month', first_sale, sale_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers,
        sum(amount)::DOUBLE AS revenue
    FROM dated
    GROUP BY ALL
)
SELECT
    * EXCLUDE (revenue),
    first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
    active_customers / cohort_size AS retention,
    revenue
FROM cells
