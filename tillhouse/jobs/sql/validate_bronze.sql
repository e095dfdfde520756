-- The eleven checks on the whole tables, without their free-text details.
-- uses: check_results
SELECT * EXCLUDE (load_date) FROM check_results WHERE load_date IS NULL
