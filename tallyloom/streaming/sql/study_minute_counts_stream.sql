SELECT *
FROM (SELECT date_trunc('minute', create_time) AS window_start,
             date_trunc('minute', create_time) + INTERVAL 1 MINUTE AS window_end,
             count(*) AS event_count
      FROM study_logs GROUP BY ALL)
WHERE window_end + INTERVAL 1 MINUTE <= (SELECT max(create_time) FROM study_logs)
