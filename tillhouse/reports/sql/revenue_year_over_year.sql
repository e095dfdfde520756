-- Each month against the same month a year before.
-- uses: calendar_revenue
WITH months AS (
    SELECT month, region, sum(amount) AS amount FROM calendar_revenue GROUP BY ALL
)
SELECT
    strftime(this.month, '%Y-%m') AS year_month,
    this.region,
    this.amount::DOUBLE AS revenue,
    earlier.amount::DOUBLE AS revenue_last_year,
    if(earlier.amount > 0, (coalesce(this.amount, 0) - earlier.amount) / earlier.amount, 0) AS revenue_yoy_pct
FROM months AS this
LEFT JOIN months AS earlier ON earlier.month = this.month - INTERVAL 1 YEAR AND earlier.region = this.region
