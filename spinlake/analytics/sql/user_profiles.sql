SELECT user_id,
    last(first_name ORDER BY time_ms, first_name) FILTER (first_name <> '') AS first_name,
    last(last_name ORDER BY time_ms, last_name) FILTER (last_name <> '') AS last_name,
    last(gender ORDER BY time_ms, gender) FILTER (gender <> '') AS gender,
    last(level ORDER BY time_ms, level) FILTER (level <> '') AS level,
    last(location ORDER BY time_ms, location) FILTER (location <> '') AS location,
    epoch_ms(min(time_ms)) AS first_seen, epoch_ms(max(time_ms)) AS last_seen, count(*) AS event_rows
FROM user_events
GROUP BY user_id
