SELECT hour_timestamp, unnest(['total_listens', 'unique_listeners']) AS metric,
    unnest([total_listens, unique_listeners]) AS value
FROM hourly_stats
