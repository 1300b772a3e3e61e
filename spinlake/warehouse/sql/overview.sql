SELECT count(*) AS total_listens, count(DISTINCT song) AS total_songs, count(DISTINCT artist) AS total_artists,
    count(DISTINCT user_id) AS total_users, count(DISTINCT session_id) AS total_sessions
FROM listens
