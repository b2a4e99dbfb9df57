SELECT *, row_number() OVER (ORDER BY heat_score DESC, subject_id)::INTEGER AS position
FROM (SELECT subject_id, s.subject_name, count(study_id) AS study_count,
             count(DISTINCT l.creator) AS learner_count,
             coalesce(sum(download_count), 0)::BIGINT AS total_downloads,
             100 * learner_count + total_downloads AS heat_score
      FROM subjects s LEFT JOIN study_logs l USING (subject_id)
      GROUP BY subject_id, s.subject_name)
