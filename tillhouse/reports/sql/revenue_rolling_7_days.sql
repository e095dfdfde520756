-- Revenue of the last seven calendar days.
-- uses: calendar_revenue
SELECT
    calendar_date,
    region,
    sum(amount)::DOUBLE AS revenue,
    (sum(sum(amount)) OVER (PARTITION BY region ORDER BY calendar_date RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE
        AS revenue_7_days
FROM calendar_revenue
GROUP BY calendar_date, region
