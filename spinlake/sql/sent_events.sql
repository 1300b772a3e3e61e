-- Every message decoded, with mistyped numbers as null.
SELECT msg_offset, msg_time, msg_value, doc,
    doc ->> 'ts' AS ts,
    doc ->> 'userId' AS user_id,
    CASE WHEN json_type(doc, 'sessionId') LIKE '%INT' THEN try_cast(doc ->> 'sessionId' AS BIGINT) END AS session_id,
    doc ->> 'page' AS page,
    doc ->> 'auth' AS auth,
    doc ->> 'method' AS method,
    CASE WHEN json_type(doc, 'status') LIKE '%INT' THEN try_cast(doc ->> 'status' AS INT) END AS status,
    doc ->> 'level' AS level,
    CASE WHEN json_type(doc, 'itemInSession') LIKE '%INT' THEN try_cast(doc ->> 'itemInSession' AS INT) END
        AS item_in_session,
    doc ->> 'location' AS location,
    doc ->> 'userAgent' AS user_agent,
    doc ->> 'lastName' AS last_name,
    doc ->> 'firstName' AS first_name,
    doc ->> 'registration' AS registration,
    doc ->> 'gender' AS gender,
    doc ->> 'artist' AS artist,
    doc ->> 'song' AS song,
    CASE WHEN json_type(doc, 'length') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'length' AS FLOAT) END
        AS length,
    CASE WHEN regexp_full_match(ts, '[0-9]{1,13}') THEN ts::BIGINT END AS time_ms
FROM sent_documents
