WITH counted AS (
    SELECT artist, count(user_id) AS rec_rows, count(DISTINCT user_id) AS users_reached,
        count(*) FILTER (user_id IS NULL) AS plays
    FROM (SELECT coalesce(artist, '') AS artist, user_id FROM rec_snapshot UNION ALL SELECT artist, NULL FROM listens)
    GROUP BY artist
)
SELECT *, rec_rows / greatest(sum(rec_rows) OVER (), 1) AS rec_share,
    plays / greatest(sum(plays) OVER (), 1) AS play_share,
    CASE WHEN plays > 0 THEN rec_share / play_share END AS exposure_ratio
FROM counted
