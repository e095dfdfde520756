-- The revenue of each region and channel on every calendar day; null without sales.
-- uses: exact_sales, dim_date
WITH days AS (
    SELECT sale_date AS calendar_date, region, channel, sum(amount) AS amount
    FROM exact_sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT unnest((SELECT list(calendar_date) FROM dim_date)) AS calendar_date, region, channel
    FROM (SELECT DISTINCT region, channel FROM days)
)
SELECT *, date_trunc('month', calendar_date)::DATE AS month
FROM grid LEFT JOIN days USING (calendar_date, region, channel)
