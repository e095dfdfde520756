-- The online share of revenue per month and region.
-- uses: exact_sales
SELECT
    year_month,
    region,
    sum(amount)::DOUBLE AS total_revenue,
    sum(if(channel = 'Online', amount, 0))::DOUBLE AS online_revenue,
    if(total_revenue > 0, online_revenue / total_revenue, 0) AS online_share
FROM exact_sales
GROUP BY year_month, region
