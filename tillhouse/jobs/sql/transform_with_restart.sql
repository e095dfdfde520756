-- The tables of a run that was stopped after its first stage.
-- uses: build_silver_layer, build_gold_layer, dq_scorecard
SELECT 'silver' AS stage, table_name, clean_rows AS row_count, 1 AS attempt FROM build_silver_layer
UNION ALL
SELECT 'gold', table_name, row_count, 2 FROM build_gold_layer
UNION ALL
SELECT 'report', 'dq_scorecard', count(*), 2 FROM dq_scorecard
