WITH visits AS (
    SELECT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS first_date
    FROM timed_listens
    GROUP BY user_id, event_date
)
SELECT listen_date, count(DISTINCT user_id) FILTER (event_date = listen_date) AS users_1d,
    count(DISTINCT user_id) FILTER (event_date > listen_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_date = listen_date) AS new_users
FROM (SELECT DISTINCT event_date AS listen_date FROM visits)
JOIN visits ON event_date BETWEEN listen_date - 27 AND listen_date
GROUP BY listen_date
