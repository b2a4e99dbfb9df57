SELECT movie_id, title, genres, count(*) AS cnt_rating,
       round(1000 * sum(rating) / count(rating)) / 1000 AS avg_rating,
       round(stddev_samp(rating), 3) AS std_rating,
       round(1000 * count(*) FILTER (rating >= 4) / count(*)) / 10 AS pct_high_rating
FROM movies JOIN movie_ratings USING (movie_id)
GROUP BY ALL
HAVING count(*) >= 50
