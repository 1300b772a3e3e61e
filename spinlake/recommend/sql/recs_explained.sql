WITH vectors AS (
    SELECT song, song_idx, features::DOUBLE[] AS v, sqrt(list_sum([x::DOUBLE * x FOR x IN features])) AS size
    FROM song_factors
    WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10 AND len([x FOR x IN features IF x <> 0]) > 0
), recommended AS (
    SELECT DISTINCT user_id, song FROM rec_snapshot
), reasons AS (
    SELECT r.user_id, r.song, p.song AS because_song, p.plays AS because_plays,
        list_sum([a.v[n] * b.v[n] FOR n IN range(1, 11)]) / (a.size * b.size) AS cosine
    FROM recommended AS r
    JOIN (SELECT user_id, song, count(*) AS plays FROM listens GROUP BY ALL) AS p ON p.user_id = r.user_id AND p.song <> r.song
    JOIN vectors AS a ON a.song = r.song
    JOIN vectors AS b ON b.song = p.song
    QUALIFY row_number() OVER (PARTITION BY r.user_id, r.song ORDER BY cosine DESC, b.song_idx) = 1
)
SELECT user_id, song, because_song, cosine, because_plays FROM recommended LEFT JOIN reasons USING (user_id, song)
