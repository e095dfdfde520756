-- Rows by the days between sale and landing.
-- uses: raw_sales
WITH sold AS (
    SELECT
        dataset,
        load_date,
        try_strptime(regexp_extract(raw_ts, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')::DATE AS sale_date
    FROM raw_sales
), delays AS (
    SELECT
        dataset,
        (load_date - sale_date)::INT AS delay_days,
        count(*) AS row_count,
        count(DISTINCT sale_date) AS sale_dates
    FROM sold
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(row_count) OVER (PARTITION BY dataset ORDER BY delay_days) / sum(row_count) OVER (PARTITION BY dataset)
        AS cumulative_share
FROM delays
