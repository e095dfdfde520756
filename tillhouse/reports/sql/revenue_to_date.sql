-- Running totals of month and year.
-- uses: calendar_revenue
SELECT
    calendar_date,
    region,
    channel,
    amount::DOUBLE AS revenue,
    (sum(amount) OVER (PARTITION BY region, channel, month ORDER BY calendar_date))::DOUBLE AS revenue_mtd,
    (sum(amount) OVER (PARTITION BY region, channel, year(calendar_date) ORDER BY calendar_date))::DOUBLE AS revenue_ytd
FROM calendar_revenue
