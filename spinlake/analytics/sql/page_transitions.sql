SELECT page, next_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY page) AS probability
FROM (
    SELECT page, lead(page) OVER (PARTITION BY user_id, session_id ORDER BY time_ms, item_in_session, page) AS next_page
    FROM (SELECT DISTINCT user_id, session_id, time_ms, item_in_session, page FROM session_events)
)
GROUP BY page, next_page
