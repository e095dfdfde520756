-- Valid till lines, one per id.
-- uses: store_sales_outcomes
SELECT * EXCLUDE (load_date, unreadable_fields, broken_rule, place)
FROM store_sales_outcomes
WHERE broken_rule IS NULL AND place = 1
