SELECT msg_offset + 1 AS first_missing, following - 1 AS last_missing, following - msg_offset - 1 AS lost,
    msg_time AT TIME ZONE 'UTC' AS time_before, time_after AT TIME ZONE 'UTC' AS time_after
FROM (
    SELECT msg_offset, msg_time, lead(msg_offset) OVER offsets AS following, lead(msg_time) OVER offsets AS time_after
    FROM topic_messages
    WINDOW offsets AS (ORDER BY msg_offset)
)
WHERE following > msg_offset + 1
