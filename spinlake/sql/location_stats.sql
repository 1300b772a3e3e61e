-- Plays and users per location.
SELECT location, count(*) AS total_plays, count(DISTINCT user_id) AS unique_users, split_part(location, ',', 1) AS city
FROM listens
GROUP BY location
