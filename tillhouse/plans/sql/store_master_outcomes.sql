-- Every store row, cleaned, with its place among the rows of its id.
WITH cleaned AS (
    SELECT
        nullif(store_id, '') AS store_id,
        nullif(store_name, '') AS store_name,
        trim(nullif(region, ''), ' ') AS region,
        nullif(country, '') AS country,
        nullif(store_type, '') AS store_type,
        nullif(opened_date, '') AS opened_date
    FROM store_master
)
SELECT
    *,
    row_number() OVER (PARTITION BY store_id ORDER BY store_name, region, country, store_type, opened_date) AS place
FROM cleaned
