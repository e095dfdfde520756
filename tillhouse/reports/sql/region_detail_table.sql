-- Revenue, share, rank, customers and mean sale of each region.
-- uses: exact_regions
SELECT
    region,
    gross_revenue::DOUBLE AS regional_revenue,
    coalesce(gross_revenue / nullif(sum(gross_revenue) OVER (), 0), 0) AS revenue_share,
    (rank() OVER (ORDER BY gross_revenue DESC))::INT AS region_rank,
    gross_revenue * count(*) OVER () > sum(gross_revenue) OVER () AS above_average,
    num_transactions,
    unique_customers,
    avg_transaction_value::DOUBLE AS avg_transaction_value,
    format('${:,.2f}', avg_transaction_value::DOUBLE) AS avg_value_label
FROM exact_regions
