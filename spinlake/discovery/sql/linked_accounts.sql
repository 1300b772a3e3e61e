WITH RECURSIVE visits AS (SELECT DISTINCT user_id, session_id FROM lake_events WHERE user_id <> ''),
links AS (SELECT DISTINCT a.user_id AS other, b.user_id AS onward FROM visits AS a JOIN visits AS b USING (session_id)),
reached AS (
    SELECT user_id, user_id AS other FROM visits
    UNION
    SELECT user_id, onward FROM reached JOIN links USING (other)
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
