SELECT movie_id, title, position, (position + 19) // 20 AS page
FROM (SELECT *, row_number() OVER (ORDER BY lower(title) NULLS LAST, movie_id) AS position
      FROM movies)
