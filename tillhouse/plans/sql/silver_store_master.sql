-- Stores, one per id.
-- uses: store_master_outcomes
SELECT * EXCLUDE (place)
FROM store_master_outcomes
WHERE place = 1
