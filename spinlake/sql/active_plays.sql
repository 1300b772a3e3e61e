-- The play counts of users with at least three listens.
SELECT * FROM play_counts QUALIFY sum(play_count) OVER (PARTITION BY user_id) >= 3
