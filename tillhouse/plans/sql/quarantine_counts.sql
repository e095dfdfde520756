-- Raw rows per source and outcome.
-- uses: row_outcomes
SELECT
    dataset,
    outcome,
    count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS raw_rows,
    row_count / raw_rows AS share
FROM row_outcomes
GROUP BY dataset, outcome
