-- The rejected raw rows, without their free-text raw record.
-- uses: row_outcomes
SELECT dataset, record_key, outcome AS reason FROM row_outcomes WHERE outcome <> 'kept'
