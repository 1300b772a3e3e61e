-- Events of any page with a user, a session and a usable time.
SELECT user_id, session_id, time_ms, coalesce(item_in_session, 0) AS item_in_session, coalesce(page, '') AS page,
    coalesce(song, '') AS song, coalesce(artist, '') AS artist
FROM user_events
WHERE session_id IS NOT NULL
