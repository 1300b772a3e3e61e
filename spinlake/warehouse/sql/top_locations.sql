SELECT * FROM location_stats ORDER BY total_plays DESC, location LIMIT 10
