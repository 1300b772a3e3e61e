SELECT batch_no, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_time) AS newest_time, coalesce(sum(count(*)) OVER later, 0)::BIGINT AS waiting,
    min(min(msg_time)) OVER later AS oldest_waiting_time
FROM (SELECT *, (row_number() OVER (ORDER BY msg_offset) - 1) // 5000 + 1 AS batch_no FROM topic_messages)
GROUP BY batch_no
WINDOW later AS (ORDER BY batch_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
