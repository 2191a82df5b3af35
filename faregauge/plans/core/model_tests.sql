-- uses: staged_fares, deal_scores
WITH tested (model_name, column_name, value) AS (
    SELECT 'staged_fares', 'fare_id', fare_id FROM staged_fares
    UNION ALL SELECT 'staged_snapshots', 'snapshot_id', snapshot_id FROM staged_snapshots
    UNION ALL SELECT 'route_baselines', 'baseline_id', baseline_id FROM route_baselines
    UNION ALL SELECT 'deal_scores', 'snapshot_id', snapshot_id FROM deal_scores
    UNION ALL SELECT 'deal_scores', 'deal_score', deal_score::VARCHAR FROM deal_scores
),
occurrences AS (SELECT *, count(*) AS n FROM tested GROUP BY ALL),
results (model_name, column_name, test_name, failures) AS (
    SELECT model_name, column_name, 'not_null', count(*) - count(value) FROM tested GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'unique', count(value) FILTER (n > 1)
    FROM occurrences WHERE column_name <> 'deal_score' GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM results
