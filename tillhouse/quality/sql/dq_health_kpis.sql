-- Quality figures by month and dataset, with totals.
-- uses: dq_scorecard
WITH runs AS (
    SELECT *, strftime(load_date, '%Y-%m') AS month, dataset AS feed FROM dq_scorecard WHERE scope = 'run'
)
SELECT
    coalesce(month, 'ALL') AS year_month,
    coalesce(feed, 'ALL') AS dataset,
    sum(checks_passed) / sum(checks_run) AS checks_passed_pct,
    sum(total_records_flagged)::BIGINT AS records_flagged,
    sum(total_records_flagged) / sum(total_records_checked) AS flagged_rate
FROM runs
GROUP BY CUBE (month, feed)
HAVING count(*) > 0
