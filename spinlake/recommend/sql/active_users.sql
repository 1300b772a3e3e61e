SELECT user_id, sum(play_count)::BIGINT AS plays, count(*) AS songs FROM active_plays GROUP BY user_id
