-- Every user's score for every title under the stored model, by brute force.
SELECT user_id, song, song_idx, list_dot_product(u.features::DOUBLE[], s.features::DOUBLE[]) AS score
FROM (SELECT * FROM user_factors WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10) AS u,
    (SELECT * FROM song_factors WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10) AS s
