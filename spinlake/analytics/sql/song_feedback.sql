WITH plays AS (
    SELECT user_id, session_id, time_ms, max({'song': song, 'artist': artist}) AS play
    FROM session_events
    WHERE page = 'NextSong'
    GROUP BY ALL
),
feedback AS (SELECT * FROM session_events WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist'))
SELECT play.song AS song, play.artist AS artist, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
    count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM feedback ASOF JOIN plays USING (user_id, session_id, time_ms)
GROUP BY play
