-- The narrowest type that fits all values of each source, load and column.
-- uses: raw_values
WITH fits AS (
    SELECT
        *,
        value <> '' AS filled,
        regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INT) IS NOT NULL AS is_int,
        regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(value, 'NaN| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_double,
        regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL AS is_date,
        regexp_full_match(
            value, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)? *'
        ) AND try_cast(trim(value, ' ')[:10] AS DATE) IS NOT NULL AS is_timestamp
    FROM raw_values
)
SELECT
    dataset,
    load_date,
    column_name,
    CASE
        WHEN bool_and(is_int) FILTER (filled) THEN 'int'
        WHEN bool_and(is_bigint) FILTER (filled) THEN 'bigint'
        WHEN bool_and(is_double) FILTER (filled) THEN 'double'
        WHEN bool_and(is_date) FILTER (filled) THEN 'date'
        WHEN bool_and(is_timestamp) FILTER (filled) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (filled) AS value_count
FROM fits
GROUP BY dataset, load_date, column_name
