SELECT subject_id, subject_name, study_count, count(rating) AS rating_count,
       coalesce(sum(rating), 0) AS total_rating, coalesce(avg(rating), 4.5) AS avg_rating
FROM (SELECT s.subject_id, s.subject_name, count(study_id) AS study_count
      FROM subjects s
      LEFT JOIN study_logs l ON l.subject_id = s.subject_id OR l.subject_name = s.subject_name
      GROUP BY ALL)
LEFT JOIN subject_ratings USING (subject_id)
GROUP BY ALL
