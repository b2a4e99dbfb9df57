SELECT CASE WHEN study_days > 15 THEN '活跃用户' WHEN study_days > 5 THEN '普通用户'
            WHEN studies > 0 THEN '沉默用户' ELSE '新手用户' END AS segment,
       count(*) AS learners, avg(studies) AS avg_studies, avg(subject_count) AS avg_subjects,
       avg(study_days) AS avg_days, coalesce(sum(duration), 0) / 60 AS total_hours,
       (sum(count(*)) OVER ())::BIGINT AS all_learners
FROM (SELECT count(study_id) AS studies, count(DISTINCT subject_id) AS subject_count,
             count(DISTINCT l.create_time::DATE) AS study_days, sum(duration) AS duration
      FROM platform_users LEFT JOIN study_logs l ON creator = username
      WHERE user_type = '学员'
      GROUP BY user_id)
GROUP BY 1
