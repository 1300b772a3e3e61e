SELECT city, level, gender, count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(length::DOUBLE) / 60 AS minutes
FROM (SELECT *, split_part(location, ',', 1) AS city FROM listens)
GROUP BY CUBE (city, level, gender)
HAVING count(*) > 0
