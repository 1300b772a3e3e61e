SELECT coalesce(ts, '') AS ts, coalesce(user_id, '') AS user_id, coalesce(session_id, 0) AS session_id,
    coalesce(page, '') AS page, coalesce(auth, '') AS auth, coalesce(method, '') AS method,
    coalesce(status, 0) AS status, coalesce(level, '') AS level, coalesce(item_in_session, 0) AS item_in_session,
    coalesce(location, '') AS location, coalesce(user_agent, '') AS user_agent, coalesce(last_name, '') AS last_name,
    coalesce(first_name, '') AS first_name, coalesce(registration, '') AS registration, coalesce(gender, '') AS gender,
    coalesce(artist, '') AS artist, coalesce(song, '') AS song, coalesce(length, 0) AS length
FROM lake_events
