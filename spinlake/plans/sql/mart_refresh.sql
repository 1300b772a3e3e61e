SELECT *, (SELECT count(*) FROM listens) AS listens
FROM (
    SELECT unnest(['stg_events', 'fct_listens']) AS relation, count(*) AS row_count FROM listens
    UNION ALL SELECT 'mart_top_artists', count(*) FROM artist_stats
    UNION ALL SELECT 'mart_hourly_trends', count(*) FROM hourly_stats
    UNION ALL SELECT 'mart_location_stats', count(*) FROM location_stats
    UNION ALL SELECT 'mart_user_play_counts', count(*) FROM play_counts
)
