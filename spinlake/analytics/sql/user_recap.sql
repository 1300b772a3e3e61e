WITH favourites AS (
    SELECT user_id, (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS plays, artist AS top_artist,
        count(*) AS top_artist_plays, rank() OVER (PARTITION BY artist ORDER BY count(*) DESC) AS fan_rank
    FROM timed_listens
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
),
days AS (
    SELECT user_id, event_date - (row_number() OVER (PARTITION BY user_id ORDER BY event_date))::INT AS streak
    FROM timed_listens
    GROUP BY user_id, event_date
)
SELECT favourites.*, sum(length)::BIGINT AS active_days, max(length) AS longest_streak
FROM favourites JOIN (SELECT user_id, count(*) AS length FROM days GROUP BY user_id, streak) USING (user_id)
GROUP BY ALL
