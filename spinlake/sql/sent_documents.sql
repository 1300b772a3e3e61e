-- Every message with its JSON object, or null if it holds none.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
FROM (SELECT *, try(decode(msg_value)) AS body FROM topic_messages)
