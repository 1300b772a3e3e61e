SELECT coalesce(doc ->> 'artist', '') AS artist, count(*) AS play_count,
    count(DISTINCT doc ->> 'userId') AS unique_listeners,
    round_even(sum(coalesce(try_cast((doc -> 'length')::VARCHAR AS FLOAT), 0)::DOUBLE) / 60 * 100, 0) / 100
        AS total_minutes_played
FROM (SELECT CASE WHEN starts_with(line_text, '{') AND json_valid(line_text) THEN line_text END AS doc FROM feed_lines)
WHERE (doc ->> 'page') = 'NextSong' AND (doc ->> 'userId') <> ''
GROUP BY artist
ORDER BY play_count DESC, artist
LIMIT 10
