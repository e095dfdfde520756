-- The headline figures of the region page.
-- uses: region_detail_table
SELECT
    sum(gross_revenue)::DOUBLE AS regional_revenue,
    count(*) AS regions_covered,
    (SELECT count(*) FROM region_detail_table WHERE above_average) AS regions_above_average,
    max(region) FILTER (revenue_rank = 1) AS top_region,
    avg(avg_transaction_value)::DOUBLE AS avg_transaction_value
FROM exact_regions
