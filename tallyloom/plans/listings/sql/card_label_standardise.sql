WITH wordings AS (
    SELECT card_id, 1 AS priority, education AS e, work_year AS w, com_size AS s
    FROM {{card_line_roles}}
    UNION ALL
    SELECT card_id, 2, words, words, words
    FROM (SELECT card_id, list_aggregate(card_lines, 'string_agg', ' ') AS words
          FROM job_cards WHERE len(card_lines) >= 5)
)
SELECT card_id,
       coalesce(arg_min(CASE
           WHEN e LIKE '%博士%' THEN '博士' WHEN e LIKE '%硕士%' THEN '硕士'
           WHEN e LIKE '%本科%' THEN '本科' WHEN e LIKE '%大专%' THEN '大专'
           WHEN regexp_matches(e, '高中|中专') THEN '高中' WHEN e LIKE '%不限%' THEN '学历不限'
       END, priority), '') AS education,
       coalesce(arg_min(CASE
           WHEN regexp_matches(w, '应届|在校|实习|管培|培训生|校招|1年以下|1年以内|无需经验|无经验') THEN '应届'
           WHEN regexp_matches(w, '1-3 ?年') THEN '1-3年'
           WHEN regexp_matches(w, '3-5 ?年') THEN '3-5年'
           WHEN regexp_matches(w, '5-10 ?年') THEN '5-10年'
           WHEN regexp_matches(w, '10年|十年以上') THEN '10年以上'
           WHEN w LIKE '%不限%' THEN '经验不限'
       END, priority), '') AS work_year,
       coalesce(arg_min(CASE
           WHEN regexp_matches(s, '(10000|万)人以上') THEN '10000人以上'
           WHEN regexp_matches(s, '1000-(9999|10000)人') THEN '1000-9999人'
           WHEN regexp_matches(s, '500-(999|1000)人') THEN '500-999人'
           WHEN regexp_matches(s, '100-(499|500)人') THEN '100-499人'
           WHEN regexp_matches(s, '50-(99|100)人') THEN '50-99人'
           WHEN regexp_matches(s, '20-(99|100)人') THEN '20-99人'
           WHEN regexp_matches(s, '20人以下|1-20人|少于20人') THEN '20人以下'
           WHEN s LIKE '%上市%' THEN '1000-9999人'
       END, priority), '') AS com_size
FROM wordings
GROUP BY card_id
