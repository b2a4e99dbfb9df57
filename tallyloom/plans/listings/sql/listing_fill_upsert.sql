WITH incoming AS (
    SELECT *
    FROM job_cards
    JOIN {{pay_range_parse_strict}} USING (card_id)
    JOIN {{card_field_extract}} USING (card_id)
    WHERE title <> '' AND company <> ''
    QUALIFY card_id = min(card_id) OVER (PARTITION BY title, company)
), stored AS (
    SELECT *, if(listing_id = min(listing_id) OVER (PARTITION BY job_name, com_name), job_name, NULL)
               AS matchable_name
    FROM job_listings
), paired AS (
    SELECT l, c,
           if(coalesce(l.education, '') = '', nullif(c.education, ''), NULL) AS new_education,
           if(coalesce(l.work_year, '') = '', nullif(c.work_year, ''), NULL) AS new_work_year,
           if(coalesce(l.com_type, '') = '', nullif(c.com_type, ''), NULL) AS new_type,
           if(coalesce(l.com_size, '') = '', nullif(c.com_size, ''), NULL) AS new_size,
           l.listing_id IS NULL AS is_new
    FROM stored l FULL JOIN incoming c ON matchable_name = title AND com_name = company
)
SELECT l.listing_id AS listing_id, c.card_id AS card_id,
       if(is_new, c.title, l.job_name) AS job_name, if(is_new, c.company, l.com_name) AS com_name,
       if(is_new, coalesce(c.salary_lower, 0), l.salary_lower) AS salary_lower,
       if(is_new, coalesce(c.salary_high, 0), l.salary_high) AS salary_high,
       if(is_new, c.education, coalesce(new_education, l.education)) AS education,
       if(is_new, c.work_year, coalesce(new_work_year, l.work_year)) AS work_year,
       if(is_new, c.com_type, coalesce(new_type, l.com_type)) AS com_type,
       if(is_new, c.com_size, coalesce(new_size, l.com_size)) AS com_size,
       CASE WHEN is_new THEN 'inserted'
            WHEN coalesce(new_education, new_work_year, new_type, new_size) IS NULL THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM paired
