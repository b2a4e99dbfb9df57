SELECT 'users' AS metric, NULL::VARCHAR AS label, count(*)::DOUBLE AS amount FROM platform_users
UNION ALL SELECT 'subjects', NULL, count(*) FROM subjects
UNION ALL SELECT 'studies', NULL, count(*) FROM study_logs
UNION ALL SELECT 'ratings', NULL, count(*) FROM subject_ratings
UNION ALL SELECT 'total_duration', NULL, coalesce(sum(duration), 0) FROM study_logs
UNION ALL SELECT 'avg_duration', NULL, coalesce(avg(duration), 0) FROM study_logs
UNION ALL SELECT 'studies_per_user', NULL,
                 coalesce(round(10 * (SELECT count(*) FROM study_logs) / nullif(count(*), 0)) / 10, 0)
          FROM platform_users
UNION ALL SELECT 'users_by_type', user_type, count(*) FROM platform_users GROUP BY user_type
UNION ALL SELECT 'subjects_by_status', status, count(*) FROM subjects GROUP BY status
