-- The sales fact.
-- uses: conformed_sales
SELECT * EXCLUDE (has_region)
FROM conformed_sales
WHERE has_region
