SELECT user_id, session_id, epoch_ms(min(time_ms)) AS started_at, epoch_ms(max(time_ms)) AS ended_at,
    count(*) AS event_rows, count(*) FILTER (page = 'NextSong') AS listens,
    count(DISTINCT artist) FILTER (page = 'NextSong' AND artist <> '') AS artists,
    first(page ORDER BY time_ms, item_in_session, page) AS entry_page,
    last(page ORDER BY time_ms, item_in_session, page) AS exit_page
FROM session_events
GROUP BY user_id, session_id
