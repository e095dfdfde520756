-- Each data line of the CSV deliveries beside its file's header.
-- uses: export_lines
SELECT data.*, headers.fields AS header, data.fields IS NOT NULL AND headers.fields IS NOT NULL AS accepted
FROM export_lines AS data JOIN export_lines AS headers USING (source, file_id)
WHERE data.line_number > 1 AND headers.line_number = 1
