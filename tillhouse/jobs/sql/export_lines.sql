-- The non-empty lines of the CSV deliveries as lists of values; null for a line with broken quotes.
-- uses: export_files
WITH split AS (
    SELECT
        * EXCLUDE (content),
        [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line <> '']
            AS lines
    FROM export_files
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) || ',' AS line, generate_subscripts(lines, 1) AS line_number FROM split
)
SELECT
    source,
    file_id,
    load_date,
    line_number,
    line[:-2] AS text,
    CASE WHEN regexp_full_match(line, '(?:' || field_pattern || ')+') THEN [
        nullif(if(starts_with(field, '"'), regexp_replace(field[2:-2], escape_pattern, '\1', 'g'), field), '')
        FOR field IN regexp_extract_all(line, field_pattern, 1)
    ] END AS fields
FROM numbered
