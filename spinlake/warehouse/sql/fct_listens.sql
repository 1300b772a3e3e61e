SELECT upper(md5(user_id || ts || session_id)) AS event_id, epoch_ms(time_ms // 1000 * 1000) AS event_time,
    user_id, session_id, artist, song, length, page, location
FROM listens
