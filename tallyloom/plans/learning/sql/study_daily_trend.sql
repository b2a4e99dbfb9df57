SELECT create_time::DATE AS study_date, count(*) AS study_count,
       coalesce(sum(duration), 0)::BIGINT AS total_duration,
       coalesce(avg(duration), 0) AS avg_duration
FROM study_logs
WHERE create_time IS NOT NULL
GROUP BY 1
