WITH plays AS (
    SELECT time_ms AS start_ms, time_ms + floor(length)::BIGINT * 1000 AS end_ms
    FROM timed_listens
    WHERE length BETWEEN 1 AND 86400
),
changes AS (
    SELECT start_ms AS at_ms, 1 AS change FROM plays
    UNION ALL SELECT end_ms, -1 FROM plays
    UNION ALL SELECT unnest(range(start_ms // 3600000 * 3600000, end_ms, 3600000)), 0 FROM plays
)
SELECT date_trunc('hour', epoch_ms(at_ms)) AS hour_timestamp, max(playing)::BIGINT AS peak_plays,
    epoch_ms(first(at_ms ORDER BY playing DESC, at_ms)) AS peak_at
FROM (SELECT at_ms, sum(sum(change)) OVER (ORDER BY at_ms) AS playing FROM changes GROUP BY at_ms)
WHERE playing > 0
GROUP BY hour_timestamp
