SELECT count(*) AS total_jobs,
       round(5 * sum(salary_lower::BIGINT + salary_high) / count(salary_lower::BIGINT + salary_high))
           / 10 AS avg_salary,
       max(salary_high) AS max_salary,
       (SELECT city FROM job_listings WHERE city IS NOT NULL
        GROUP BY city ORDER BY count(*) DESC, city LIMIT 1) AS top_city,
       count(DISTINCT city) AS city_count
FROM job_listings
