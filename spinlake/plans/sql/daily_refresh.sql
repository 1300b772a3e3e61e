WITH steps AS (
    SELECT 1 AS step_no, 'check_freshness' AS step, count(*) AS seen
    FROM bucket_objects
    WHERE object_key LIKE 'data%.parquet' AND last_modified >= TIMESTAMPTZ '2025-04-06 00:00:00+00'
    UNION ALL SELECT 2, 'check_events', count(*) FROM lake_events
    UNION ALL SELECT 3, 'build_models', count(*) FROM listens
    UNION ALL SELECT 4, 'check_models', count(*) FROM play_counts
    UNION ALL SELECT 5, 'train', count(*) FROM active_plays
    UNION ALL SELECT 6, 'check_recommendations', count(DISTINCT user_id) FROM active_plays
)
SELECT step_no, step, if(step_no > failure, NULL, seen) AS observed,
    CASE WHEN step_no > failure THEN 'skipped' WHEN step_no = failure THEN 'failed' ELSE 'passed' END AS status
FROM (SELECT *, min(step_no) FILTER (step_no IN (1, 2, 6) AND seen = 0) OVER () AS failure FROM steps)
