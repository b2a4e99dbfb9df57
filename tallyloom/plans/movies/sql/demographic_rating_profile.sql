SELECT dimension, group_value, count(DISTINCT user_id) AS user_cnt, count(*) AS rating_cnt,
       round(1000 * sum(rating) / count(rating)) / 1000 AS avg_rating,
       round(median(rating), 2) AS median_rating
FROM (SELECT user_id, 'gender' AS dimension, gender AS group_value FROM viewers
      UNION ALL
      SELECT user_id, 'age', age::VARCHAR FROM viewers)
JOIN movie_ratings USING (user_id)
GROUP BY ALL
