SELECT DISTINCT user_id FROM rec_snapshot ORDER BY user_id
