-- Listens and listeners per calendar hour.
SELECT event_hour AS hour_timestamp, count(*) AS total_listens, count(DISTINCT user_id) AS unique_listeners
FROM listens
GROUP BY event_hour
