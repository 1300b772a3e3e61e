-- Plays, listeners and minutes per artist.
SELECT artist, count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
    round_even(sum(length::DOUBLE) / 60 * 100, 0) / 100 AS total_minutes_played
FROM listens
GROUP BY artist
