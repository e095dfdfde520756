-- Times that the strict format rejects, read as other ISO forms.
-- uses: raw_sales
WITH unreadable AS (
    SELECT
        *,
        regexp_extract(
            raw_ts,
            '^ *(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)'
                || '(?:(:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?)?)? *$',
            ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']
        ) AS part
    FROM raw_sales
    WHERE raw_ts <> ''
        AND try_strptime(regexp_extract(raw_ts, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') IS NULL
)
SELECT
    dataset,
    record_key,
    raw_ts,
    try_cast(trim(concat(part.day, ' ', part.clock, part.seconds)) AS TIMESTAMP)
        - to_minutes(coalesce(
            try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || part.minutes AS INT), 0
        ))
        AS recovered_ts,
    recovered_ts::DATE AS sale_date
FROM unreadable
