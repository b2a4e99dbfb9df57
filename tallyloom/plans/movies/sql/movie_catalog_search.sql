WITH rated AS (
    SELECT movie_id, title, count(rating) AS n,
           round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
    FROM movies JOIN movie_ratings USING (movie_id)
    WHERE contains(lower(title), 'the') AND list_contains(string_split(genres, '|'), 'Drama')
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n DESC, avg_rating DESC, movie_id) AS position,
       movie_id, title, n, avg_rating,
       count(*) OVER () AS total_matches, (count(*) OVER () + 19) // 20 AS total_pages
FROM rated
WHERE n >= 5 AND avg_rating BETWEEN 3 AND 5
QUALIFY position <= 20
