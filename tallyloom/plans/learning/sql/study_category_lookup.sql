SELECT study_id, s.subject_id AS matched_subject_id, coalesce(category, '') AS category
FROM study_logs
LEFT JOIN (SELECT DISTINCT ON (subject_name) * FROM subjects ORDER BY subject_id DESC) s
    USING (subject_name)
