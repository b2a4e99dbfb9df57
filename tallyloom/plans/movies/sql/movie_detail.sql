SELECT r.movie_id, if(m.movie_id IS NULL, 'Movie ' || r.movie_id, title) AS title,
       if(m.movie_id IS NULL, ['Unknown'], string_split(genres, '|')) AS genre_list,
       round(100 * sum(rating) / count(*)) / 100 AS avg_rating, count(*) AS n
FROM movie_ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.movie_id IN (0, 1, 7, 50) AND rating IS NOT NULL
GROUP BY ALL
