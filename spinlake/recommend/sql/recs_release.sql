SELECT stage_no, ['initial', 'released', 'rolled_back'][stage_no] AS stage, user_id, count(*) AS list_rows,
    count(DISTINCT song) AS titles, arg_min(song, rec_rank) AS top_song, arg_min_null(artist, rec_rank) AS top_artist
FROM (SELECT *, unnest([1, 3]) AS stage_no FROM rec_snapshot_prev UNION ALL BY NAME SELECT *, 2 AS stage_no FROM rec_snapshot)
GROUP BY stage_no, user_id
