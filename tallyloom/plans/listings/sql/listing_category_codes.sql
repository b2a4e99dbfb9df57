SELECT field, coalesce(nullif(raw, ''), '未知') AS label,
       (row_number() OVER (PARTITION BY field ORDER BY label) - 1)::INTEGER AS code, count(*) AS n
FROM (SELECT unnest(['city', 'work_year', 'education', 'com_type', 'com_size']) AS field,
             unnest([city, work_year, education, com_type, com_size]) AS raw
      FROM job_listings)
GROUP BY field, label
