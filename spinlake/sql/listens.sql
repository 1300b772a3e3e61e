-- Song starts by logged-in users, with null text as '' and null numbers as 0.
SELECT * REPLACE (
    coalesce(ts, '') AS ts, coalesce(session_id, 0) AS session_id, coalesce(item_in_session, 0) AS item_in_session,
    coalesce(artist, '') AS artist, coalesce(song, '') AS song, coalesce(length, 0) AS length,
    coalesce(location, '') AS location, coalesce(level, '') AS level, coalesce(gender, '') AS gender
)
FROM dated_events
WHERE page = 'NextSong' AND user_id <> ''
