SELECT card_id, left(title, 255) AS job_name, left(company, 255) AS com_name,
       least(p.salary_lower, p.salary_high) AS salary_lower,
       greatest(p.salary_lower, p.salary_high) AS salary_high,
       left(education, 50) AS education, left(work_year, 50) AS work_year,
       left(com_type, 50) AS com_type, left(com_size, 50) AS com_size,
       coalesce(tags, '') AS job_benefits, left(town, 50) AS city, left(quarter, 50) AS district,
       left(town || '·' || quarter, 255) AS job_area
FROM (SELECT *, coalesce(city, '未知') AS town, coalesce(nullif(area, ''), town) AS quarter
      FROM job_cards)
JOIN {{pay_range_parse_basic}} p USING (card_id)
JOIN {{card_field_extract}} USING (card_id)
WHERE title <> '' AND company <> ''
  AND p.salary_lower BETWEEN 1 AND 200 AND p.salary_high BETWEEN 1 AND 200
QUALIFY card_id = min(card_id) OVER (PARTITION BY title, company)
