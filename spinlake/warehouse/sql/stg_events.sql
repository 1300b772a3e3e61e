WITH spellings AS (SELECT ts AS spelling FROM listens UNION SELECT registration FROM listens),
parsed AS (
    SELECT spelling, CASE
        WHEN regexp_full_match(spelling, '\d{13}') THEN epoch_ms(spelling::BIGINT // 1000 * 1000)
        WHEN regexp_full_match(spelling, '\d{9,10}') THEN epoch_ms(spelling::BIGINT * 1000)
        WHEN regexp_full_match(spelling, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(spelling, '\.\d+', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS moment
    FROM spellings
)
SELECT sent.moment AS event_time, signed_up.moment AS registered_at, user_id, session_id, page,
    coalesce(auth, '') AS auth, level, artist, song, length, coalesce(first_name, '') AS first_name,
    coalesce(last_name, '') AS last_name, gender, location, coalesce(user_agent, '') AS user_agent
FROM listens
LEFT JOIN parsed AS sent ON sent.spelling = ts
LEFT JOIN parsed AS signed_up ON signed_up.spelling = registration
