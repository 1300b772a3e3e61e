SELECT location, unnest(['total_plays', 'unique_users']) AS metric, unnest([total_plays, unique_users]) AS value
FROM (SELECT * FROM location_stats ORDER BY total_plays DESC, location LIMIT 10)
