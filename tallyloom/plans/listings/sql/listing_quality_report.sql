SELECT *, coalesce(100 * filled / nullif(total, 0), 0) AS coverage_pct,
       CASE WHEN coverage_pct > 80 THEN 'OK' WHEN coverage_pct > 50 THEN 'WARN' ELSE 'FAIL' END
           AS status
FROM (SELECT unnest(['education', 'work_year', 'com_type', 'com_size', 'company', 'salary']) AS field,
             unnest([count(nullif(education, '')), count(nullif(work_year, '')),
                     count(nullif(com_type, '')), count(nullif(com_size, '')),
                     count(nullif(com_name, '')),
                     count(*) FILTER (salary_lower <> 0 AND salary_high <> 0)]) AS filled,
             count(*) AS total
      FROM job_listings)
