SELECT (SELECT count(DISTINCT movie_id) FROM movies) AS movies,
       (SELECT count(DISTINCT user_id) FROM viewers) AS viewers,
       (SELECT count(*) FROM movie_ratings) AS ratings
