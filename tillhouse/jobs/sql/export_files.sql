-- The CSV deliveries that are read, each with the patterns of a field and of an escape in its dialect.
SELECT 'store_sales' AS source, *, '("(?:[^"\\]|\\.)*"|[^",]*),' AS field_pattern, '\\(.)' AS escape_pattern
FROM pos_export_files
WHERE starts_with(file_path, 'exports/pos/') AND string_split(file_path, '/')[-1] GLOB 'store_sales*.csv'
UNION ALL
SELECT 'product_catalog', *, '("(?:[^"]|"")*"|[^",]*),', '"(")'
FROM catalog_export_files
WHERE string_split(file_path, '/')[-1] = 'product_catalog.csv'
UNION ALL
SELECT 'store_master', *, '("(?:[^"]|"")*"|[^",]*),', '"(")'
FROM store_export_files
WHERE string_split(file_path, '/')[-1] = 'store_master.csv'
