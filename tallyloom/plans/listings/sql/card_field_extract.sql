SELECT card_id,
       CASE WHEN words LIKE '%博士%' THEN '博士' WHEN words LIKE '%硕士%' THEN '硕士'
            WHEN words LIKE '%本科%' THEN '本科'
            WHEN regexp_matches(words, '大专|中专|中技') THEN '大专'
            WHEN words LIKE '%高中%' THEN '高中' WHEN words LIKE '%学历不限%' THEN '学历不限'
            ELSE '' END AS education,
       CASE WHEN regexp_matches(words, '\d-\d+ *年')
                THEN regexp_extract(words, '(\d+-\d+) *年', 1) || '年'
            WHEN regexp_matches(words, '应届|在校|实习生|培训生|管培生|校招') THEN '应届'
            WHEN regexp_matches(words, '\d年以上') THEN regexp_extract(words, '\d+年以上')
            WHEN regexp_matches(words, '\d *年 *经验')
                THEN regexp_extract(words, '(\d+) *年 *经验', 1) || '年以上'
            WHEN words LIKE '%经验不限%' THEN '经验不限' WHEN words LIKE '%一年以内%' THEN '1-3年'
            WHEN words LIKE '%1年以内%' THEN '应届' ELSE '' END AS work_year,
       if(parts.size <> '', trim(parts.industry, ' '), coalesce(com_info, '')) AS com_type,
       coalesce(parts.size, '') AS com_size
FROM (SELECT *, concat(title, ' ', tags) AS words,
             regexp_extract(
                 com_info, '(?s)^(.*?)(?:民营|国企|外资|合资|事业单位)?(\d+人以上|\d+-\d+人|少于\d+人)',
                 ['industry', 'size']) AS parts
      FROM job_cards)
