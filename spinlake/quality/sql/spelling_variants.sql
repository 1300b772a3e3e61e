SELECT field, spelling, count(*) AS plays, first_value(spelling) OVER alike AS usual_spelling,
    first_value(count(*)) OVER alike AS usual_plays
FROM (SELECT unnest(['artist', 'song', 'location']) AS field, unnest([artist, song, location]) AS spelling FROM listens),
    -- Printable ASCII and its full-width forms.
    (SELECT string_agg(chr(n::INT), '' ORDER BY n) AS narrow, string_agg(chr(n::INT + 65248), '' ORDER BY n) AS wide
     FROM range(33, 127) AS codes(n))
GROUP BY field, spelling, narrow, wide
WINDOW alike AS (
    PARTITION BY field,
        trim(regexp_replace(lower(nfc_normalize(translate(spelling, wide, narrow))), '[\s\pZ]+', ' ', 'g'))
    ORDER BY count(*) DESC, spelling
)
QUALIFY spelling <> usual_spelling
