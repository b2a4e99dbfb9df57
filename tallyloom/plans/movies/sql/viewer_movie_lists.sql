SELECT user_id, list(movie_id ORDER BY rated_at NULLS LAST, movie_id) AS movie_ids,
       count(*) AS n, count(DISTINCT movie_id) AS distinct_movies,
       coalesce(sum(rating), 0) AS rating_sum
FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id
