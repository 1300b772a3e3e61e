SELECT song, artist, count(*) AS judged, count(*) FILTER (heard_ms < 30000) AS skips, skips / judged AS skip_rate
FROM (
    SELECT song, artist, lead(time_ms) OVER plays - time_ms AS heard_ms
    FROM (SELECT DISTINCT * FROM session_events WHERE page = 'NextSong')
    WINDOW plays AS (PARTITION BY user_id, session_id ORDER BY time_ms, item_in_session, song, artist)
)
WHERE heard_ms IS NOT NULL
GROUP BY song, artist
