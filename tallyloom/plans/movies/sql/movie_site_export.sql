WITH rated AS (
    SELECT r.movie_id, rating, gender, age, genres,
           if(m.movie_id IS NULL, 'Movie ' || r.movie_id, title) AS title
    FROM movie_ratings r
    LEFT JOIN movies m ON m.movie_id = r.movie_id
    LEFT JOIN viewers USING (user_id)
    WHERE r.movie_id IS NOT NULL AND rating IS NOT NULL
), by_genre AS (
    SELECT *, unnest(string_split(genres, '|')) AS genre FROM rated
), all_movies AS (
    SELECT movie_id, title, round(100 * sum(rating) / count(*)) / 100 AS avg_rating, count(*) AS n
    FROM rated GROUP BY ALL
), of_women AS (
    SELECT movie_id, title, round(100 * sum(rating) / count(*)) / 100 AS avg_rating, count(*) AS n
    FROM rated WHERE gender = 'F' AND age = 18 GROUP BY ALL
), all_genres AS (
    SELECT genre, round(100 * sum(rating) / count(*)) / 100 AS avg_rating, count(*) AS n
    FROM by_genre GROUP BY genre
), of_men AS (
    SELECT genre, round(100 * sum(rating) / count(*)) / 100 AS avg_rating, count(*) AS n
    FROM by_genre WHERE gender = 'M' AND age = 25 GROUP BY genre
)
SELECT (SELECT count(*) FROM movies) AS total_movies,
       (SELECT count(*) FROM viewers) AS total_users,
       count(*) AS total_ratings,
       (SELECT coalesce(list(e ORDER BY n DESC, movie_id)[:500], [])
        FROM all_movies e) AS movie_stats,
       (SELECT coalesce(list(e ORDER BY avg_rating DESC, n DESC, movie_id)[:10], [])
        FROM all_movies e WHERE n >= 2000) AS top10_movies,
       (SELECT coalesce(list(e ORDER BY avg_rating DESC, n DESC, movie_id)[:10], [])
        FROM of_women e) AS female_top10,
       (SELECT coalesce(list(e ORDER BY n DESC, genre), []) FROM all_genres e) AS genre_stats,
       (SELECT coalesce(list(e ORDER BY avg_rating DESC, n DESC, genre)[:3], [])
        FROM of_men e) AS male_genre_top3,
       [count(*) FILTER (trunc(rating) = 1), count(*) FILTER (trunc(rating) = 2),
        count(*) FILTER (trunc(rating) = 3), count(*) FILTER (trunc(rating) = 4),
        count(*) FILTER (trunc(rating) = 5)] AS star_counts
FROM rated
