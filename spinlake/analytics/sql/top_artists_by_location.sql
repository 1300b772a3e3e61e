SELECT location, (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist))::INT AS artist_rank,
    artist, plays,
    plays / sum(plays) OVER (PARTITION BY location) / (sum(plays) OVER (PARTITION BY artist) / sum(plays) OVER ())
        AS lift
FROM (SELECT location, artist, count(*) AS plays FROM listens GROUP BY ALL)
QUALIFY artist_rank <= 3
