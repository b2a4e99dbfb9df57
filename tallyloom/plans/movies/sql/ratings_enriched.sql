SELECT user_id, gender,
       CASE age WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34'
                WHEN 35 THEN '35-44' WHEN 45 THEN '45-49' WHEN 50 THEN '50-55'
                WHEN 56 THEN '56+' ELSE age::VARCHAR END AS age_group,
       occupation, movie_id, title, rating,
       strftime(make_timestamp(rated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS rating_time
FROM movie_ratings JOIN viewers USING (user_id) JOIN movies USING (movie_id)
