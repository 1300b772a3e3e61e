SELECT event_date, split_part(replace(coalesce(user_agent, ''), '"', ''), ' ', 1) AS client_version,
    count(*) AS requests, count(*) FILTER (status >= 400) AS errors, errors / requests AS error_rate,
    count(DISTINCT user_id) FILTER (status >= 400 AND user_id <> '') AS users_affected
FROM dated_events
WHERE time_ms IS NOT NULL
GROUP BY event_date, client_version
