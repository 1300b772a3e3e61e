-- The listens among the topic's messages, with null text as '' and null numbers as 0.
SELECT msg_offset, msg_time, user_id, time_ms, date_trunc('hour', epoch_ms(time_ms)) AS event_hour,
    coalesce(ts, '') AS ts, coalesce(session_id, 0) AS session_id, coalesce(item_in_session, 0) AS item_in_session,
    coalesce(artist, '') AS artist, coalesce(song, '') AS song
FROM sent_events
WHERE page = 'NextSong' AND user_id <> ''
