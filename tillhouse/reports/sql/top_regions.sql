-- The six regions of highest revenue.
-- uses: exact_regions
SELECT
    region, gross_revenue::DOUBLE AS gross_revenue, revenue_rank,
    (count(*) OVER () + 1 - revenue_rank)::INT AS bar_position
FROM exact_regions
WHERE revenue_rank <= 6
