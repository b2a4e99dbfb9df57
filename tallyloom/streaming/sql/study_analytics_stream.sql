SELECT date_trunc('minute', create_time) AS minute_start, subject_id, count(*) AS study_count,
       coalesce(sum(duration), 0)::BIGINT AS total_duration,
       coalesce(sum(download_count), 0)::BIGINT AS total_downloads
FROM study_logs
WHERE create_time IS NOT NULL
GROUP BY ALL
