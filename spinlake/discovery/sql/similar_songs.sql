WITH audiences AS (
    SELECT user_id, song, count(*) OVER (PARTITION BY song) AS size FROM listens WHERE song <> '' GROUP BY user_id, song
)
SELECT a.song,
    (row_number() OVER (PARTITION BY a.song ORDER BY count(*) * count(*) / b.size DESC, b.song))::INT AS similar_rank,
    b.song AS similar_song, count(*) AS shared_listeners, count(*) / sqrt(a.size * b.size) AS cosine
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.song <> b.song
GROUP BY a.song, b.song, a.size, b.size
HAVING count(*) >= 3
QUALIFY similar_rank <= 10
