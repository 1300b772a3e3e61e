WITH texts AS (
    SELECT column_name, count(value) AS filled, count(*) FILTER (value = '') AS defaults,
        count(DISTINCT value) AS kinds, max(length(value))::INT AS max_chars
    FROM (SELECT * EXCLUDE (session_id, status, item_in_session, length) FROM lake_events)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
),
numbers AS (
    SELECT column_name, count(value), count(*) FILTER (value = 0), count(DISTINCT value), NULL
    FROM (SELECT session_id, status, item_in_session FROM lake_events) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
    UNION ALL
    SELECT 'length', count(length), count(*) FILTER (length = 0), count(DISTINCT length), NULL FROM lake_events
)
SELECT column_name, (SELECT count(*) FROM lake_events) - coalesce(filled, 0) AS null_count,
    coalesce(defaults, 0) AS default_count, coalesce(kinds, 0) AS distinct_count, max_chars
FROM (SELECT column_name FROM (DESCRIBE lake_events))
LEFT JOIN (SELECT * FROM texts UNION ALL SELECT * FROM numbers) USING (column_name)
