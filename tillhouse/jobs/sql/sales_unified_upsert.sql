-- Each sale in its latest version.
-- uses: sale_versions
SELECT *
FROM sale_versions
QUALIFY row_number() OVER (PARTITION BY channel, sale_id ORDER BY last_load_date DESC NULLS LAST) = 1
