WITH moments AS (
    SELECT user_id, time_ms, max(level) AS level, count(*) FILTER (page = 'NextSong') AS listens,
        lag(max(level)) OVER (PARTITION BY user_id ORDER BY time_ms) IS DISTINCT FROM max(level) AS changed
    FROM user_events
    WHERE level IN ('free', 'paid')
    GROUP BY user_id, time_ms
)
SELECT user_id, version::INT AS version, level, epoch_ms(min(time_ms)) AS valid_from,
    epoch_ms(lead(min(time_ms)) OVER (PARTITION BY user_id ORDER BY version)) AS valid_to,
    sum(listens)::BIGINT AS listens
FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY user_id ORDER BY time_ms) AS version FROM moments)
GROUP BY user_id, version, level
