SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song, artist))::INT AS rec_rank,
    song, artist, score
FROM (SELECT user_id, song, max(score) AS score FROM rec_snapshot GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT song, artist FROM active_plays) USING (song)
