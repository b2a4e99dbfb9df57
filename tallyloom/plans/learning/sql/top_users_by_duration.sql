SELECT row_number() OVER (ORDER BY total_duration DESC, user_id)::INTEGER AS position, *,
       if(total_duration >= 60,
          concat(total_duration // 60, '小时', total_duration % 60, '分'),
          concat(total_duration, '分钟')) AS duration_text
FROM (SELECT user_id, username, real_name, count(study_id) AS study_count,
             coalesce(sum(duration), 0)::BIGINT AS total_duration
      FROM platform_users LEFT JOIN study_logs ON creator = username
      GROUP BY ALL)
QUALIFY position <= 10
