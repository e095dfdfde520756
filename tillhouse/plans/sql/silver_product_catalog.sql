-- Priced products, one per id.
-- uses: product_catalog_outcomes
SELECT * EXCLUDE (broken_rule, place)
FROM product_catalog_outcomes
WHERE broken_rule IS NULL AND place = 1
