WITH rated AS (
    SELECT * FROM movie_ratings JOIN movies USING (movie_id) LEFT JOIN viewers USING (user_id)
), by_genre AS (
    SELECT *, unnest(string_split(genres, '|')) AS genre FROM rated
), items AS (
    SELECT 'movie_stats' AS report, movie_id::VARCHAR AS item, movie_id, rating FROM rated
    UNION ALL
    SELECT 'top10_movies', movie_id::VARCHAR, movie_id, rating FROM rated
    UNION ALL
    SELECT 'female_18_24_top10', movie_id::VARCHAR, movie_id, rating
    FROM rated WHERE gender = 'F' AND age = 18
    UNION ALL
    SELECT 'genre_stats', genre, NULL, rating FROM by_genre
    UNION ALL
    SELECT 'male_25_34_genre_top3', genre, NULL, rating
    FROM by_genre WHERE gender = 'M' AND age = 25
    UNION ALL
    SELECT 'rating_distribution', rating::VARCHAR, NULL, rating FROM movie_ratings
), figures AS (
    SELECT report, item, movie_id, count(*) AS n,
           round(1000 * sum(rating) / count(rating)) / 1000 AS avg_rating
    FROM items GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY report ORDER BY avg_rating DESC NULLS LAST, movie_id, item) AS place
    FROM figures
    WHERE n >= CASE report WHEN 'movie_stats' THEN 50 WHEN 'top10_movies' THEN 2000
                           WHEN 'female_18_24_top10' THEN 20 ELSE 0 END
)
SELECT report, item, n, avg_rating
FROM ranked
WHERE place <= CASE WHEN report LIKE '%top10%' THEN 10 WHEN report LIKE '%top3' THEN 3 ELSE place END
UNION ALL
SELECT 'user_activity',
       CASE WHEN n >= 500 THEN '高活跃 (>=500)' WHEN n >= 100 THEN '中活跃 (100-499)'
            ELSE '低活跃 (<100)' END,
       count(*), round(sum(thousandths) / count(thousandths)) / 1000
FROM (SELECT count(*) AS n, round(1000 * sum(rating) / count(rating)) AS thousandths
      FROM movie_ratings GROUP BY user_id)
GROUP BY 2
