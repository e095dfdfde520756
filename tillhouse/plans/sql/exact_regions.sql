-- Totals per region in decimals.
-- uses: exact_sales
SELECT
    region,
    count(DISTINCT sale_id) AS num_transactions,
    count(DISTINCT customer_id) AS unique_customers,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount) AS gross_revenue,
    ((floor(sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT * 0.01 AS avg_transaction_value,
    (row_number() OVER (ORDER BY sum(amount) DESC, region))::INT AS revenue_rank
FROM exact_sales
GROUP BY region
