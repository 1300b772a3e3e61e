SELECT song, artist, sum(play_count)::BIGINT AS plays,
    row_number() OVER (PARTITION BY song ORDER BY sum(play_count) DESC, artist) = 1 AS is_main
FROM active_plays
GROUP BY song, artist
