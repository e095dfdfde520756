-- Each day's landed rows against the median of the four latest such weekdays that had any.
-- uses: raw_sales
WITH counted AS (
    SELECT dataset, load_date, count(*) AS landed FROM raw_sales WHERE load_date IS NOT NULL GROUP BY ALL
), feeds AS (
    SELECT DISTINCT dataset, min(load_date) OVER () AS first_day, max(load_date) OVER () AS last_day FROM counted
), calendar AS (
    SELECT dataset, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS load_date FROM feeds
), days AS (
    SELECT dataset, load_date, coalesce(landed, 0) AS row_count
    FROM calendar LEFT JOIN counted USING (dataset, load_date)
), paired AS (
    SELECT days.*, earlier.landed
    FROM days
    LEFT JOIN counted AS earlier
        ON earlier.dataset = days.dataset AND dayofweek(earlier.load_date) = dayofweek(days.load_date)
            AND earlier.load_date < days.load_date
    QUALIFY row_number() OVER (PARTITION BY days.dataset, days.load_date ORDER BY earlier.load_date DESC) <= 4
), compared AS (
    SELECT dataset, load_date, row_count, median(landed) AS usual_rows FROM paired GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN usual_rows > 0 AND row_count = 0 THEN 'FAILED'
        WHEN usual_rows > 0 AND row_count NOT BETWEEN usual_rows / 2 AND usual_rows * 2 THEN 'WARNING'
        ELSE 'PASSED'
    END AS status
FROM compared
