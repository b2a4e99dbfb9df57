WITH logs AS (
    SELECT *, create_time::DATE AS study_day FROM study_logs
), islands AS (
    SELECT creator,
           study_day - row_number() OVER (PARTITION BY creator ORDER BY study_day)::INTEGER AS island
    FROM (SELECT DISTINCT creator, study_day FROM logs WHERE study_day IS NOT NULL)
), streaks AS (
    SELECT creator AS username, max(length) AS longest
    FROM (SELECT creator, count(*) AS length FROM islands GROUP BY creator, island)
    GROUP BY creator
)
SELECT user_id, count(study_id) AS study_count,
       coalesce(sum(duration), 0) / 60 AS study_hours,
       coalesce(round(100 * sum(duration) / count(duration)) / 100, 0) AS avg_duration,
       count(DISTINCT study_day) AS study_days,
       count(*) FILTER (study_day >= (SELECT max(study_day) - 7 FROM logs)) AS review_count,
       count(DISTINCT subject_id) AS subject_count,
       coalesce(max(longest), 0) AS max_consecutive_days,
       CASE WHEN count(study_id) = 0 THEN '新手用户'
            WHEN count(DISTINCT study_day) > 15 THEN '活跃用户'
            WHEN count(DISTINCT study_day) > 5 THEN '普通用户' ELSE '沉默用户' END AS segment
FROM platform_users LEFT JOIN streaks USING (username) LEFT JOIN logs ON creator = username
WHERE user_type = '学员'
GROUP BY user_id
