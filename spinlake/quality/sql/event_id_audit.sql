SELECT upper(md5(user_id || ts || session_id)) AS event_id, count(*) AS listens,
    count(DISTINCT (user_id, ts, session_id, item_in_session, artist, song)) AS variants,
    CASE variants WHEN 1 THEN 'replay' WHEN count(*) THEN 'collision' ELSE 'both' END AS finding
FROM listens
GROUP BY event_id
HAVING count(*) > 1
