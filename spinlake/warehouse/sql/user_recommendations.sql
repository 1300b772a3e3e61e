SELECT rec_rank, song, coalesce(artist, '') AS artist, round_even(score::DOUBLE * 100, 0) / 100 AS score
FROM rec_snapshot
WHERE user_id = '7'
ORDER BY rec_rank
