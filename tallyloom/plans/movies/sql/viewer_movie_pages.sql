SELECT user_id, (place + 99) // 100 AS page, list(movie_id ORDER BY place) AS movie_ids
FROM (SELECT *,
             row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS LAST, movie_id) AS place
      FROM movie_ratings
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
GROUP BY ALL
