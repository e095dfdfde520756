-- The eleven checks for each load, and with a null load date for the whole tables.
-- uses: row_findings, declared_checks
WITH counted AS (
    SELECT
        load_date,
        dataset,
        check_name,
        count(*) AS checked,
        if(check_name = 'duplicate_primary_key', count(*) - count(DISTINCT record_key), count(*) FILTER (fails))
            AS failed
    FROM row_findings
    GROUP BY dataset, check_name, ROLLUP (load_date)
), expected AS (
    SELECT *, unnest((SELECT list_append(list(DISTINCT load_date), NULL) FROM row_findings)) AS load_date
    FROM declared_checks
), results AS (
    SELECT expected.*, coalesce(required_columns, checked, 0) AS records_checked, coalesce(failed, 0) AS records_failed
    FROM expected
    LEFT JOIN counted
        ON counted.load_date IS NOT DISTINCT FROM expected.load_date
        AND counted.dataset = expected.dataset
        AND counted.check_name = expected.check_name
)
SELECT
    load_date,
    check_name,
    dataset,
    CASE
        WHEN records_failed = 0 THEN 'PASSED'
        WHEN can_block AND records_failed * 50 >= records_checked THEN 'FAILED'
        ELSE 'WARNING'
    END AS status,
    records_checked,
    records_failed,
    if(records_checked = 0, 0, (records_failed * 10000000 // records_checked + 5) // 10) / 10000 AS failure_rate_pct
FROM results
