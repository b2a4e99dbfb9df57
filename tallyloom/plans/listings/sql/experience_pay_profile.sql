SELECT work_year, row_number() OVER (ORDER BY step NULLS LAST, work_year)::INTEGER AS position,
       count(listing_id) AS n,
       round(10 * sum(salary_lower) / count(salary_lower)) / 10 AS avg_low,
       round(10 * sum(salary_high) / count(salary_high)) / 10 AS avg_high,
       round(5 * sum(both_ends) / count(both_ends)) / 10 AS avg_salary
FROM (SELECT *, salary_lower::BIGINT + salary_high AS both_ends
      FROM job_listings WHERE work_year <> '')
FULL JOIN (VALUES ('应届', 1), ('1-3年', 2), ('3-5年', 3), ('5-10年', 4), ('10年以上', 5))
    AS career(work_year, step) USING (work_year)
GROUP BY work_year, step
