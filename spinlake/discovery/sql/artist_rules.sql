WITH heard AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, session_id) AS basket, artist
    FROM lake_events
    WHERE page = 'NextSong' AND user_id <> '' AND session_id IS NOT NULL AND artist <> ''
),
size AS (SELECT max(basket) AS total, greatest(3, max(basket) / 500) AS needed FROM heard),
common AS (SELECT * FROM heard QUALIFY count(*) OVER (PARTITION BY artist) >= (SELECT needed FROM size)),
twos AS (
    SELECT basket, [a.artist, b.artist] AS members FROM common AS a JOIN common AS b USING (basket)
    WHERE a.artist < b.artist
    QUALIFY count(*) OVER (PARTITION BY a.artist, b.artist) >= (SELECT needed FROM size)
),
frequent AS (
    SELECT members, count(*) AS baskets
    FROM (
        SELECT [artist] AS members FROM common
        UNION ALL SELECT members FROM twos
        UNION ALL SELECT members || [artist] FROM twos JOIN common USING (basket) WHERE artist > members[2]
    )
    GROUP BY members
    HAVING count(*) >= (SELECT needed FROM size)
),
rules AS (
    SELECT baskets, consequent, [member FOR member IN members IF member <> consequent] AS rest
    FROM (SELECT *, unnest(members) AS consequent FROM frequent)
)
SELECT rest[1] AS artist_1, rest[2] AS artist_2, consequent, rules.baskets, rules.baskets / given.baskets AS confidence,
    confidence / (alone.baskets / (SELECT total FROM size)) AS lift
FROM rules JOIN frequent AS given ON given.members = rest JOIN frequent AS alone ON alone.members = [consequent]
