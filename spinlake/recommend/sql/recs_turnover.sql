WITH placed AS (
    SELECT is_new, user_id, song, row_number() OVER (PARTITION BY is_new, user_id ORDER BY min(rec_rank)) AS place
    FROM (SELECT *, false AS is_new FROM rec_snapshot_prev UNION ALL BY NAME SELECT *, true AS is_new FROM rec_snapshot)
    GROUP BY is_new, user_id, song
), users AS (
    SELECT user_id, CASE WHEN count(o.place) = 0 THEN 'new' WHEN count(n.place) = 0 THEN 'dropped' ELSE 'both' END AS status,
        count(o.place + n.place) AS kept, count(*) - count(o.place) AS added, count(*) - count(n.place) AS removed,
        count(*) FILTER (o.place <> n.place) AS moved
    FROM (FROM placed WHERE NOT is_new) AS o FULL JOIN (FROM placed WHERE is_new) AS n USING (user_id, song)
    GROUP BY user_id
)
SELECT *, (added + removed) / (2 * kept + added + removed) AS turnover,
    (SELECT coalesce(sum(added + removed) / sum(2 * kept + added + removed), 0) FROM users WHERE status = 'both') <= 0.5
        AS gate_passed
FROM users
