-- Revenue per day and channel.
-- uses: exact_sales
SELECT sale_date, channel, sum(amount)::DOUBLE AS total_revenue
FROM exact_sales
WHERE sale_date IS NOT NULL
GROUP BY ALL
