SELECT thumb.msg_offset AS thumb_offset, play.msg_offset AS play_offset, user_id, thumb.page,
    coalesce(play.song, '') AS song, coalesce(play.artist, '') AS artist
FROM (SELECT * FROM sent_events WHERE page IN ('Thumbs Up', 'Thumbs Down') AND user_id <> '') AS thumb
JOIN (SELECT * FROM sent_events WHERE page = 'NextSong' AND length BETWEEN 1 AND 86400) AS play
    USING (user_id, session_id)
WHERE thumb.time_ms >= play.time_ms AND thumb.time_ms < play.time_ms + floor(play.length)::BIGINT * 1000
