-- Both channels' shares of each region's revenue.
-- uses: regional_channel_mix
WITH bars AS (
    SELECT region, sum(revenue) AS overall, unnest(['In-Store', 'Online']) AS channel
    FROM regional_channel_mix
    GROUP BY region
)
SELECT
    region, channel, coalesce(mix.revenue, 0) AS revenue, coalesce(mix.revenue / nullif(overall, 0), 0) AS channel_share
FROM bars LEFT JOIN regional_channel_mix AS mix USING (region, channel)
