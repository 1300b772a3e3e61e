SELECT * FROM artist_stats ORDER BY play_count DESC, artist LIMIT 10
