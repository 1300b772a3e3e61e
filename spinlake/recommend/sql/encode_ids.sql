WITH users AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS user_idx
    FROM active_plays
    GROUP BY user_id
),
songs AS (SELECT song, row_number() OVER (ORDER BY count(*) DESC, song) - 1 AS song_idx FROM active_plays GROUP BY song)
SELECT user_id, song, artist, user_idx, song_idx, play_count::FLOAT AS rating
FROM active_plays JOIN users USING (user_id) JOIN songs USING (song)
