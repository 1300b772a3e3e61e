SELECT user_id, sum(plays)::BIGINT AS listens, count(*) AS active_slots, count(*) FILTER (sessions > 1) AS shared_slots,
    max(sessions) AS peak_sessions
FROM (
    SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions
    FROM session_events
    WHERE page = 'NextSong'
    GROUP BY user_id, time_ms // 600000
)
GROUP BY user_id
HAVING max(sessions) > 1
