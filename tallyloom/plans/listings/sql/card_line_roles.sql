SELECT card_id, any_value(card_lines[1]) AS job_name,
       coalesce(arg_max(line, i) FILTER (kind = 'pay'), '') AS pay_text,
       coalesce(arg_max(line, i) FILTER (kind = 'place'), '') AS place,
       split_part(place, '·', 2) AS district,
       coalesce(arg_max(line, i) FILTER (kind = 'education'), '') AS education,
       coalesce(arg_max(line, i) FILTER (kind = 'work_year'), '') AS work_year,
       coalesce(arg_max(line, i) FILTER (kind = 'com_size'), '') AS com_size
FROM job_cards LEFT JOIN {{lines_with_roles}} USING (card_id)
WHERE len(card_lines) >= 5
GROUP BY card_id
