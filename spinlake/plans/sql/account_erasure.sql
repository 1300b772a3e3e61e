WITH named AS (
    SELECT 'lake_events' AS table_name, user_id FROM lake_events
    UNION ALL SELECT 'rec_snapshot', user_id FROM rec_snapshot
    UNION ALL SELECT 'rec_snapshot_prev', user_id FROM rec_snapshot_prev
    UNION ALL SELECT 'user_factors', user_id FROM user_factors
), marked AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM lake_events WHERE page = 'Cancel' AND user_id <> ''), false) AS erased
    FROM named
)
SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    count(DISTINCT user_id) FILTER (erased) AS users_erased, count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT user_id) FILTER (NOT erased AND user_id <> '') AS users_after
FROM (SELECT unnest(['lake_events', 'rec_snapshot', 'rec_snapshot_prev', 'user_factors']) AS table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
