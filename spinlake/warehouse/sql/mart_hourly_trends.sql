SELECT * FROM hourly_stats
