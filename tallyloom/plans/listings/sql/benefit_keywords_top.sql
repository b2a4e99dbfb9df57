SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS position, word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(
                 regexp_replace(job_benefits, '(五险一金|年终奖|带薪年假|弹性工作(不打卡)?|定期体检)', '/\1/', 'g'),
                 '[/、，+[:space:]]')) AS word
      FROM job_listings)
WHERE length(word) >= 2 AND word NOT IN ('福利', '待遇', '薪资', '面议', '优厚', '提供', '公司', '不限')
GROUP BY word
QUALIFY position <= 120
