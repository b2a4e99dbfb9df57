SELECT rating, count(*) AS cnt, round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct
FROM subject_ratings
GROUP BY rating
