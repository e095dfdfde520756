-- The core measures per month, region and channel in the slicer's range.
-- uses: exact_daily, exact_regions
SELECT
    strftime(sale_date, '%Y-%m') AS year_month,
    region,
    channel,
    revenue_rank AS region_rank,
    sum(daily.gross_revenue)::DOUBLE AS total_revenue,
    sum(daily.units_sold)::BIGINT AS total_units_sold,
    sum(daily.num_transactions)::BIGINT AS total_transactions,
    total_revenue / total_transactions AS avg_order_value,
    if(total_revenue > 0, sum(gross_margin) / total_revenue, 0) AS gross_margin_pct
FROM exact_daily AS daily JOIN exact_regions USING (region)
WHERE sale_date BETWEEN '2024-10-15' AND '2025-03-31'
GROUP BY 1, 2, 3, 4
