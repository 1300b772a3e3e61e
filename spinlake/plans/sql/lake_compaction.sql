SELECT event_date, count(*) AS event_rows, count(*) FILTER (page = 'NextSong' AND user_id <> '') AS listens,
    epoch_ms(min(time_ms)) AS first_time, epoch_ms(max(time_ms)) AS last_time
FROM dated_events
GROUP BY event_date
