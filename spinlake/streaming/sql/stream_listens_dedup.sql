SELECT DISTINCT user_id, epoch_ms(time_ms) AS event_time, session_id, item_in_session, artist, song
FROM sent_listens
WHERE time_ms IS NOT NULL
