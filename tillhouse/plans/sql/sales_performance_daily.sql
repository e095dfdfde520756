-- The daily report fact.
-- uses: exact_daily
SELECT * REPLACE (
    gross_revenue::DOUBLE AS gross_revenue,
    total_cost::DOUBLE AS total_cost,
    gross_margin::DOUBLE AS gross_margin,
    avg_order_value::DOUBLE AS avg_order_value
)
FROM exact_daily
