-- Inferred against expected types, per sales feed and load.
-- uses: bronze_schema_inference
WITH expected (place, column_name, expected_type) AS (
    VALUES
        (1, 'quantity', 'int'), (2, 'unit_price', 'double'), (3, 'discount_pct', 'double'),
        (4, 'total_amount', 'double'), (5, 'order_total', 'double'), (6, 'transaction_ts', 'timestamp'),
        (7, 'order_ts', 'timestamp'), (8, 'is_returned', 'int')
), compared AS (
    SELECT
        *,
        CASE WHEN inferred_type <> expected_type
            THEN format('{}: expected {}, got {}', column_name, expected_type, inferred_type) END
            AS mismatch
    FROM bronze_schema_inference JOIN expected USING (column_name)
    WHERE dataset IN ('store_sales', 'online_sales')
)
SELECT
    load_date,
    'column_type_conformance' AS check_name,
    dataset,
    if(count(mismatch) = 0, 'PASSED', 'WARNING') AS status,
    8::BIGINT AS records_checked,
    count(mismatch) AS records_failed,
    100 * count(mismatch) / 8 AS failure_rate_pct,
    coalesce(string_agg(mismatch, '; ' ORDER BY place), 'All types conform') AS details
FROM compared
GROUP BY load_date, dataset
