WITH grown AS (
    SELECT user_id, song, artist, location, event_hour, false AS is_new FROM listens
    UNION ALL
    SELECT user_id, coalesce(song, ''), coalesce(artist, ''), coalesce(location, ''), date_trunc('hour', epoch_ms(time_ms)), true
    FROM sent_events
    WHERE page = 'NextSong' AND user_id <> '' AND msg_time >= TIMESTAMPTZ '2025-04-07 00:00:00+00'
)
SELECT stage, relation,
    CASE relation
        WHEN 'mart_top_artists' THEN count(DISTINCT artist)
        WHEN 'mart_location_stats' THEN count(DISTINCT location)
        WHEN 'mart_hourly_trends' THEN count(DISTINCT [event_hour]) FILTER (user_id IS NOT NULL)
        WHEN 'mart_user_play_counts' THEN count(DISTINCT [user_id, song, artist]) FILTER (user_id IS NOT NULL)
        ELSE count(user_id)
    END AS row_count,
    count(user_id) AS listens, (SELECT count(*) FROM grown) - count(user_id) AS listens_behind
FROM (SELECT unnest(['landed', 'refreshed']) AS stage)
CROSS JOIN (
    SELECT unnest([
        'stg_events', 'fct_listens', 'mart_top_artists', 'mart_location_stats', 'mart_hourly_trends', 'mart_user_play_counts'
    ]) AS relation
)
LEFT JOIN grown ON NOT (is_new AND stage = 'landed' AND relation LIKE 'mart%')
GROUP BY stage, relation
