WITH entries AS (
    SELECT user_id, min(time_ms) AS entry_ms FROM user_events WHERE page = 'NextSong' AND level = 'free' GROUP BY ALL
),
views AS (
    SELECT user_id, min(time_ms) AS view_ms FROM user_events JOIN entries USING (user_id)
    WHERE page = 'Upgrade' AND time_ms > entry_ms GROUP BY ALL
),
submissions AS (
    SELECT user_id, min(time_ms) AS submit_ms FROM user_events JOIN views USING (user_id)
    WHERE page = 'Submit Upgrade' AND time_ms > view_ms GROUP BY ALL
),
payers AS (
    SELECT user_id, min(time_ms) AS paid_ms FROM user_events JOIN submissions USING (user_id)
    WHERE page = 'NextSong' AND level = 'paid' AND time_ms > submit_ms GROUP BY ALL
)
SELECT epoch_ms(entry_ms)::DATE AS entry_date, count(*) AS entered, count(view_ms) AS viewed,
    count(submit_ms) AS submitted, count(paid_ms) AS listened_paid
FROM entries LEFT JOIN views USING (user_id) LEFT JOIN submissions USING (user_id) LEFT JOIN payers USING (user_id)
GROUP BY entry_date
