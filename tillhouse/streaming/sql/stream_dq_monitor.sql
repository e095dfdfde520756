-- Rule-breaking till lines per week of landing and store.
-- uses: store_sales_outcomes
SELECT
    date_trunc('week', load_date)::DATE AS week_start,
    store_id,
    count(*) AS records_checked,
    count(broken_rule) AS records_failed,
    (records_failed * 10000000 // records_checked + 5) // 10 / 10000 AS failure_rate_pct,
    CASE
        WHEN records_failed = 0 THEN 'PASSED'
        WHEN records_failed * 50 < records_checked THEN 'WARNING'
        ELSE 'FAILED'
    END AS status
FROM store_sales_outcomes
GROUP BY 1, 2
