SELECT CASE WHEN n >= 500 THEN '高活跃 (>=500)' WHEN n >= 100 THEN '中活跃 (100-499)'
            ELSE '低活跃 (<100)' END AS activity_level,
       count(*) AS user_cnt,
       round(sum(thousandths) / count(thousandths)) / 1000 AS avg_rating,
       round(10 * sum(n) / count(*)) / 10 AS avg_rating_count
FROM (SELECT count(*) AS n, round(1000 * sum(rating) / count(rating)) AS thousandths
      FROM movie_ratings GROUP BY user_id)
GROUP BY 1
