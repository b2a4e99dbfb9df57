SELECT segment, count(studies) AS user_count, coalesce(avg(studies), 0) AS avg_studies
FROM (VALUES ('高活跃学习者', 20, NULL), ('中等活跃者', 5, 19), ('轻度参与者', 1, 4), ('新注册用户', 0, 0))
    AS segments(segment, fewest, most)
LEFT JOIN (SELECT count(study_id) AS studies
           FROM platform_users LEFT JOIN study_logs ON creator = username GROUP BY user_id)
    ON studies BETWEEN fewest AND coalesce(most, studies)
GROUP BY segment
