SELECT song, (row_number() OVER (PARTITION BY song ORDER BY count(*) DESC, next_song))::INT AS next_rank, next_song,
    count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY song) AS probability
FROM (
    SELECT song, lead(song) OVER (PARTITION BY user_id, session_id ORDER BY time_ms, item_in_session, song) AS next_song
    FROM (SELECT DISTINCT * EXCLUDE (artist) FROM session_events WHERE page = 'NextSong')
)
WHERE song <> next_song AND song <> '' AND next_song <> ''
GROUP BY song, next_song
QUALIFY next_rank <= 5
