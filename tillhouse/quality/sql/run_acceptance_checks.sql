-- Volume, coverage and quarantine rate against their bounds.
-- uses: sales_unified, raw_sales
WITH observations (check_name, observed, bound) AS (
    SELECT
        'source_datasets',
        (EXISTS (FROM store_sales))::INT + (EXISTS (FROM online_sales))::INT
            + (EXISTS (FROM product_catalog))::INT + (EXISTS (FROM store_master))::INT,
        4
    UNION ALL
    SELECT 'raw_sales_records', count(*), 500000 FROM raw_sales
    UNION ALL
    SELECT 'master_regions', count(DISTINCT coalesce(region, '')), 10 FROM store_master
    UNION ALL
    SELECT 'catalog_categories', count(DISTINCT nullif(category, '')), 3 FROM product_catalog
    UNION ALL
    SELECT 'regions_covered', count(DISTINCT region), 10 FROM sales_unified
    UNION ALL
    SELECT 'quarantine_rate', if(count(*) = 0, 0, (count(*) - (SELECT count(*) FROM sales_unified)) / count(*)), 0.05
    FROM raw_sales
)
SELECT
    check_name,
    observed::DOUBLE AS observed,
    if(check_name = 'quarantine_rate', observed < bound, observed >= bound) AS passed
FROM observations
