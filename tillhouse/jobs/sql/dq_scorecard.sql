-- The check log summed per load and dataset, alone and with all earlier loads.
-- uses: dq_log_by_load
WITH scored AS (
    SELECT load_date, dataset, unnest(['run', 'to_date']) AS scope FROM dq_log_by_load GROUP BY load_date, dataset
)
SELECT
    scored.*,
    count(*) AS checks_run,
    count(*) FILTER (status = 'PASSED') AS checks_passed,
    count(*) FILTER (status = 'WARNING') AS checks_warning,
    count(*) FILTER (status = 'FAILED') AS checks_failed,
    sum(records_checked)::BIGINT AS total_records_checked,
    sum(records_failed)::BIGINT AS total_records_flagged
FROM scored JOIN dq_log_by_load AS log ON log.dataset = scored.dataset AND log.load_date <= scored.load_date
WHERE scope = 'to_date' OR log.load_date = scored.load_date
GROUP BY ALL
