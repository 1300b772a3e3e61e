WITH hours AS (
    SELECT event_date + to_hours(unnest(range(24))) AS start FROM (SELECT DISTINCT event_date FROM timed_listens)
),
compared AS (
    SELECT start, max(coalesce(total_listens, 0)) FILTER (days_back = 0) AS total_listens,
        quantile_disc(coalesce(total_listens, 0), 0.5) FILTER (days_back > 0) AS baseline
    FROM (SELECT start, unnest(range(8))::INT AS days_back FROM hours)
    LEFT JOIN hourly_stats ON hour_timestamp = start - to_days(days_back)
    GROUP BY start
)
SELECT start AS hour_timestamp, total_listens, baseline,
    CASE
        WHEN baseline = 0 THEN 'no_baseline' WHEN total_listens > 2 * baseline THEN 'surge'
        WHEN total_listens < baseline / 2 THEN 'drop' ELSE 'normal'
    END AS finding
FROM compared
