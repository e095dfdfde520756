-- The headline figures of the sales page.
-- uses: exact_daily
WITH aged AS (
    SELECT *, date_diff('month', sale_date, max(sale_date) OVER ()) AS age FROM exact_daily
)
SELECT
    sum(gross_revenue)::DOUBLE AS total_revenue,
    sum(units_sold)::BIGINT AS total_units_sold,
    sum(num_transactions)::BIGINT AS total_transactions,
    if(total_transactions > 0, total_revenue / total_transactions, 0) AS avg_order_value,
    if(total_revenue > 0, sum(gross_margin) / total_revenue, 0) AS gross_margin_pct,
    if(total_revenue > 0, sum(if(channel = 'Online', gross_revenue, 0)) / total_revenue, 0) AS online_revenue_share,
    strftime(max(sale_date), '%Y-%m') AS latest_month,
    coalesce(sum(gross_revenue) FILTER (age = 0) / nullif(sum(gross_revenue) FILTER (age = 1), 0) - 1, 0)
        AS revenue_mom_pct
FROM aged
