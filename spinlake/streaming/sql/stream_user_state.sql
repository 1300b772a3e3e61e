SELECT user_id, coalesce(level, '') AS level, coalesce(location, '') AS location, coalesce(page, '') AS page,
    epoch_ms(time_ms) AS last_seen, msg_offset, count(*) OVER (PARTITION BY user_id) AS event_count
FROM sent_events
WHERE user_id <> '' AND time_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time_ms DESC, msg_offset DESC) = 1
