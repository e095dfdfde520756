-- Valid web orders, one per id.
-- uses: online_sales_outcomes
SELECT * EXCLUDE (load_date, broken_rule, place)
FROM online_sales_outcomes
WHERE broken_rule IS NULL AND place = 1
