SELECT sample_name, sample_rank::INT AS sample_rank, label, song, hour_timestamp, plays
FROM (
    SELECT 'artists' AS sample_name, row_number() OVER (ORDER BY play_count DESC, artist) AS sample_rank,
        artist AS label, play_count AS plays
    FROM artist_stats
    UNION ALL BY NAME
    SELECT 'locations' AS sample_name, row_number() OVER (ORDER BY total_plays DESC, location) AS sample_rank,
        location AS label, total_plays AS plays
    FROM location_stats
    UNION ALL BY NAME
    SELECT 'user_plays' AS sample_name,
        row_number() OVER (ORDER BY play_count DESC, user_id, song, artist) AS sample_rank,
        user_id AS label, song, play_count AS plays
    FROM play_counts
    UNION ALL BY NAME
    SELECT 'hours' AS sample_name, row_number() OVER (ORDER BY hour_timestamp DESC) AS sample_rank,
        hour_timestamp, total_listens AS plays
    FROM hourly_stats
    WHERE hour_timestamp IS NOT NULL
)
WHERE sample_rank <= 5
