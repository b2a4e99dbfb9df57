WITH counts AS (
    SELECT coalesce(nullif(city, ''), '未知') AS city,
           coalesce(nullif(com_type, ''), '未知') AS com_type,
           coalesce(nullif(com_size, ''), '未知') AS com_size, count(*) AS job_count,
           min(count(*)) OVER () AS low, max(count(*)) OVER () AS high
    FROM job_listings GROUP BY 1, 2, 3
)
SELECT city, com_type, com_size, job_count,
       if(job_count = low, 0,
          least(round(100000 * (job_count - low) / (95 * (high - low))) / 10, 100)) AS score,
       CASE WHEN score >= 65 THEN '高' WHEN score >= 30 THEN '中' ELSE '低' END AS demand_level,
       avg(job_count) OVER (PARTITION BY city) AS city_mean,
       avg(job_count) OVER (PARTITION BY com_type) AS type_mean,
       avg(job_count) OVER (PARTITION BY com_size) AS size_mean
FROM counts
