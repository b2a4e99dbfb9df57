SELECT row_number() OVER (ORDER BY learner_count DESC, avg_rating DESC, subject_id)::INTEGER
           AS position, *
FROM (SELECT subject_id, subject_name, creator, status,
             (SELECT count(DISTINCT l.creator)
              FROM study_logs l WHERE l.subject_id = s.subject_id) AS learner_count,
             (SELECT coalesce(round(100 * sum(rating) / count(rating)) / 100, 0)
              FROM subject_ratings r WHERE r.subject_id = s.subject_id) AS avg_rating,
             (SELECT coalesce(sum(rating), 0)
              FROM subject_ratings r WHERE r.subject_id = s.subject_id) AS total_rating
      FROM subjects s)
QUALIFY position <= 15
