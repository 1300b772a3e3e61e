SELECT artist, unnest(['play_count', 'unique_listeners', 'total_minutes_played']) AS metric,
    unnest([play_count, unique_listeners, total_minutes_played]) AS value
FROM (SELECT * FROM artist_stats ORDER BY play_count DESC, artist LIMIT 10)
