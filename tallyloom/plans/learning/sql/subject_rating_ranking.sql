SELECT *,
       row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, learner_count DESC, subject_id)
           ::INTEGER AS rating_position,
       row_number() OVER (ORDER BY popularity DESC NULLS LAST, subject_id)::INTEGER
           AS popularity_position
FROM (SELECT subject_id, subject_name, count(DISTINCT user_id) AS learner_count,
             count(rating) AS rating_count,
             round(10 * sum(rating) / count(rating)) / 10 AS avg_rating,
             round(100 * count(*) * sum(rating) / count(rating)) / 100 AS popularity,
             coalesce(avg(rating) >= 4, false) AS is_hot
      FROM subjects JOIN subject_ratings USING (subject_id)
      GROUP BY ALL)
