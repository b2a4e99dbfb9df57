WITH activity AS (
    SELECT user_id, count(study_id) AS study_count, count(DISTINCT subject_id) AS subject_count,
           count(*) FILTER (
               l.create_time::DATE >= (SELECT max(create_time)::DATE - 30 FROM study_logs)
           ) AS recent_count,
           coalesce(sum(duration), 0)::BIGINT AS total_duration,
           max(l.create_time)::DATE AS last_study_date
    FROM platform_users LEFT JOIN study_logs l ON creator = username
    GROUP BY user_id
)
SELECT user_id, study_count, subject_count,
       round(100 * study_count / greatest(subject_count, 1)) / 100 AS studies_per_subject,
       recent_count, least(round(100 * recent_count / 30) / 100, 1) AS activity_ratio,
       total_duration,
       (SELECT coalesce(round(100 * sum(rating) / count(rating)) / 100, 0)
        FROM subject_ratings r WHERE r.user_id = activity.user_id) AS avg_rating,
       last_study_date,
       CASE WHEN recent_count > 15 THEN '活跃用户' WHEN recent_count > 6 THEN '普通用户'
            WHEN study_count > 0 THEN '沉默用户' ELSE '新手用户' END AS segment
FROM activity
