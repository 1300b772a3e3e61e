SELECT * FROM active_plays
