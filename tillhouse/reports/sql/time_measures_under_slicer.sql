-- Every period of the slicer against all days of each region and channel.
-- uses: calendar_revenue
WITH shown AS (
    SELECT * FROM dim_date WHERE calendar_date BETWEEN DATE '2024-10-15' AND DATE '2025-03-20'
), periods (grain, period_start, period_end) AS (
    SELECT 'day', calendar_date, calendar_date FROM shown
    UNION ALL SELECT 'month', min(calendar_date), max(calendar_date) FROM shown GROUP BY year_month
    UNION ALL SELECT 'range', min(calendar_date), max(calendar_date) FROM shown HAVING count(*) > 0
), moved AS (
    SELECT
        *,
        period_start < period_end AND period_end = last_day(period_end) AS closes_month,
        if(closes_month, last_day(period_end - INTERVAL 1 MONTH), period_end - INTERVAL 1 MONTH) AS month_before,
        if(closes_month, last_day(period_end - INTERVAL 1 YEAR), period_end - INTERVAL 1 YEAR) AS year_before
    FROM periods
), sums AS (
    SELECT
        grain, period_start, period_end, region, channel,
        sum(amount) FILTER (calendar_date BETWEEN period_start AND period_end) AS own,
        sum(amount) FILTER (calendar_date BETWEEN date_trunc('month', period_end) AND period_end) AS mtd,
        sum(amount) FILTER (calendar_date BETWEEN date_trunc('year', period_end) AND period_end) AS ytd,
        sum(amount) FILTER (calendar_date BETWEEN period_end - 6 AND period_end) AS seven_days,
        sum(amount) FILTER (calendar_date BETWEEN period_start - INTERVAL 1 MONTH AND month_before) AS prior_month,
        sum(amount) FILTER (calendar_date BETWEEN period_start - INTERVAL 1 YEAR AND year_before) AS last_year
    FROM moved, calendar_revenue
    GROUP BY ALL
)
SELECT
    grain, period_start, period_end, region, channel,
    own::DOUBLE AS revenue,
    mtd::DOUBLE AS revenue_mtd,
    ytd::DOUBLE AS revenue_ytd,
    seven_days::DOUBLE AS revenue_7_days,
    prior_month::DOUBLE AS revenue_prior_month,
    last_year::DOUBLE AS revenue_last_year,
    if(prior_month <> 0, (coalesce(own, 0) - prior_month)::DOUBLE / prior_month::DOUBLE, 0) AS revenue_mom_pct,
    if(last_year <> 0, (coalesce(own, 0) - last_year)::DOUBLE / last_year::DOUBLE, 0) AS revenue_yoy_pct
FROM sums
