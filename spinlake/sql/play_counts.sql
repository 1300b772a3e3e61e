-- Listens per user, song and artist.
SELECT user_id, song, artist, count(*) AS play_count FROM listens GROUP BY ALL
