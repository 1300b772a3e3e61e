SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_idx))::INT AS rec_rank, song, score
FROM all_scores ANTI JOIN listens USING (user_id, song)
QUALIFY rec_rank <= 10
