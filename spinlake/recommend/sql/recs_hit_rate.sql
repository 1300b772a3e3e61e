WITH lists AS (
    SELECT user_id, song, row_number() OVER (PARTITION BY user_id ORDER BY min(rec_rank)) AS place
    FROM rec_snapshot
    GROUP BY user_id, song
    QUALIFY place <= 10
),
later AS (SELECT DISTINCT user_id, song FROM timed_listens WHERE event_date >= DATE '2025-03-31')
SELECT user_id, count(*) AS played, count(place) AS hits, hits / 10 AS precision_at_10, hits / played AS recall_at_10,
    coalesce(sum(1 / log2(place + 1)), 0) / list_sum([1 / log2(p + 2) FOR p IN range(least(10, played))]) AS ndcg_at_10
FROM later LEFT JOIN lists USING (user_id, song)
WHERE user_id IN (SELECT user_id FROM lists)
GROUP BY user_id
