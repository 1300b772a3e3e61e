SELECT * FROM hourly_stats ORDER BY hour_timestamp NULLS LAST
