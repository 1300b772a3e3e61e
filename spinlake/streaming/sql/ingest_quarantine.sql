SELECT msg_offset,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN session_id IS NULL AND json_type(doc, 'sessionId') <> 'NULL'
            OR status IS NULL AND json_type(doc, 'status') <> 'NULL'
            OR item_in_session IS NULL AND json_type(doc, 'itemInSession') <> 'NULL'
            OR length IS NULL AND json_type(doc, 'length') <> 'NULL' THEN 'bad_type'
        WHEN time_ms IS NULL THEN 'bad_ts'
        WHEN coalesce(page, '') = '' THEN 'no_page'
        WHEN page = 'NextSong' AND '' IN (coalesce(song, ''), coalesce(artist, '')) THEN 'no_song'
    END AS reason
FROM sent_events
WHERE reason IS NOT NULL
