SELECT field_name,
    CASE json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS messages, min(msg_offset) AS first_offset,
    field_name IN (
        'ts', 'userId', 'sessionId', 'page', 'auth', 'method', 'status', 'level', 'itemInSession', 'location',
        'userAgent', 'lastName', 'firstName', 'registration', 'gender', 'artist', 'song', 'length'
    ) AS declared
FROM (SELECT msg_offset, doc, unnest(json_keys(doc)) AS field_name FROM sent_documents)
GROUP BY ALL
