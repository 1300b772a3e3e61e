SELECT * FROM artist_stats
