WITH ranked AS (
    SELECT event_date AS chart_date,
        (row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, song, artist))::INT AS chart_rank,
        song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM timed_listens
    GROUP BY event_date, song, artist
)
SELECT ranked.*, previous_rank
FROM ranked
LEFT JOIN (SELECT chart_date + 1 AS chart_date, song, artist, chart_rank AS previous_rank FROM ranked)
    USING (chart_date, song, artist)
WHERE chart_rank <= 10
