SELECT 'events_visible' AS check_name, count(*) AS observed, if(count(*) = 0, 'failed', 'passed') AS status
FROM lake_events
UNION ALL
SELECT 'training_size', count(*), if(count(*) < 100, 'warned', 'passed') FROM active_plays
UNION ALL
SELECT 'recommendations_written', count(*), if(count(*) = 0, 'failed', 'passed')
FROM bucket_objects
WHERE starts_with(object_key, 'recommendations') AND ends_with(object_key, '.parquet')
