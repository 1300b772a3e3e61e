SELECT * FROM location_stats
