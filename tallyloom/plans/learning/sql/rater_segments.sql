SELECT CASE WHEN mean >= 4 THEN '高活跃' WHEN mean >= 3 THEN '中等活跃' ELSE '低活跃' END AS segment,
       count(*) AS user_count, round(avg(mean)::DECIMAL(28, 10), 2)::DOUBLE AS avg_rating
FROM (SELECT avg(rating) AS mean FROM subject_ratings GROUP BY user_id)
GROUP BY 1
