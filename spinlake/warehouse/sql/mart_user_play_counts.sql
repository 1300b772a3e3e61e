SELECT * FROM play_counts
