-- Sale ids on more than one raw row.
-- uses: raw_sales
SELECT
    dataset,
    nullif(raw_sales.record_key, '') AS record_key,
    count(*) AS row_count,
    count(*) - 1 AS surplus_rows,
    count(*) - count(DISTINCT coalesce(amount, '')) AS surplus_with_amount,
    count(DISTINCT [coalesce(value, '') FOR value IN texts]) AS versions,
    count(DISTINCT load_date) AS loads
FROM raw_sales
GROUP BY 1, 2
HAVING count(*) > 1
