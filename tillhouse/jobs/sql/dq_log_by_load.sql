-- The eleven checks on each load, without their free-text details.
-- uses: check_results
SELECT * FROM check_results WHERE load_date IS NOT NULL
