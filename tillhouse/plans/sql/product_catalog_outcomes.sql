-- Every catalog row, cleaned, with the rule it breaks and its place among the valid rows of its id.
WITH numbers AS (
    SELECT
        *,
        try_cast(regexp_extract(
            COLUMNS(['unit_cost', 'unit_price']), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS "read_\0"
    FROM product_catalog
), typed AS (
    SELECT
        nullif(product_id, '') AS product_id,
        nullif(product_name, '') AS product_name,
        array_to_string(
            [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(nullif(category, ''), ' '), ' ')], ' '
        ) AS category,
        nullif(sub_category, '') AS sub_category,
        read_unit_cost AS unit_cost,
        read_unit_price AS unit_price,
        nullif(supplier, '') AS supplier,
        nullif(launch_date, '') AS launch_date,
        if(read_unit_price IS NULL, 'missing_price', NULL) AS broken_rule
    FROM numbers
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY product_id, broken_rule
        ORDER BY product_name, category, sub_category, unit_cost, unit_price, supplier, launch_date
    ) AS place
FROM typed
