SELECT user_id, ts, session_id, item_in_session, artist, song,
    CASE count(msg_offset) OVER listen WHEN 0 THEN 'lake' WHEN count(*) OVER listen THEN 'topic' ELSE 'both' END
        AS origin,
    msg_offset
FROM (
    SELECT user_id, ts, session_id, item_in_session, artist, song, msg_offset FROM sent_listens
    UNION ALL SELECT user_id, ts, session_id, item_in_session, artist, song, NULL FROM listens
)
WINDOW listen AS (PARTITION BY user_id, ts, session_id, item_in_session)
QUALIFY row_number() OVER (listen ORDER BY msg_offset DESC NULLS LAST, artist, song) = 1
