-- The verdict on each load.
-- uses: dq_log_by_load
SELECT
    load_date,
    if(bool_or(status = 'FAILED'), 'FAILED', 'PASSED') AS verdict,
    count(*) FILTER (status = 'FAILED') AS checks_failed,
    count(*) FILTER (status = 'WARNING') AS checks_warning,
    coalesce(string_agg(dataset || '.' || check_name, ',' ORDER BY dataset, check_name) FILTER (status = 'FAILED'), '')
        AS blocking_checks
FROM dq_log_by_load
GROUP BY load_date
