-- Revenue and share of each channel.
-- uses: exact_sales
WITH channels AS (
    SELECT
        channel,
        sum(amount) AS revenue,
        sum(sum(amount)) OVER () AS overall,
        sum(sum(if(channel = 'Online', amount, 0))) OVER () AS online
    FROM exact_sales
    GROUP BY channel
)
SELECT
    channel,
    revenue::DOUBLE AS total_revenue,
    if(overall > 0, revenue / overall, 0) AS revenue_share,
    if(revenue > 0, online / revenue, 0) AS online_ratio,
    round((revenue_share * 100)::DECIMAL(18, 11)) || '%' AS share_label
FROM channels
