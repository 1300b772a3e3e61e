WITH titles AS (SELECT song, count(DISTINCT user_id) AS listeners FROM listens WHERE song <> '' GROUP BY song),
main AS (
    SELECT song, artist FROM listens GROUP BY song, artist
    QUALIFY row_number() OVER (PARTITION BY song ORDER BY count(*) DESC, artist) = 1
),
cold AS (SELECT user_id FROM listens EXCEPT SELECT user_id FROM rec_snapshot)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY listeners DESC, song))::INT AS rec_rank,
    song, artist, listeners
FROM (SELECT * FROM cold, titles) JOIN main USING (song) ANTI JOIN listens USING (user_id, song)
QUALIFY rec_rank <= 10
