-- Each month against the one before.
-- uses: calendar_revenue
WITH months AS (
    SELECT month, region, channel, sum(amount) AS amount FROM calendar_revenue GROUP BY ALL
)
SELECT
    strftime(this.month, '%Y-%m') AS year_month,
    this.region,
    this.channel,
    this.amount::DOUBLE AS revenue,
    earlier.amount::DOUBLE AS revenue_prior_month,
    if(earlier.amount > 0, (coalesce(this.amount, 0) - earlier.amount) / earlier.amount, 0) AS revenue_mom_pct
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.month = this.month - INTERVAL 1 MONTH AND earlier.region = this.region AND earlier.channel = this.channel
