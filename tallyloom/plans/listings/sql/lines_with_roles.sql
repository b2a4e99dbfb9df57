WITH cards AS (
    SELECT * FROM job_cards WHERE len(card_lines) >= 5
), lines AS (
    SELECT *, line = '面议' OR (regexp_matches(line, '\d[-~至到]\d') AND regexp_matches(line, '[万千元Kk]'))
               AS like_pay
    FROM (SELECT card_id, unnest(card_lines) AS line, generate_subscripts(card_lines, 1) AS i
          FROM cards)
    WHERE i > 1 AND length(line) >= 2 AND NOT regexp_matches(line, '女士|先生|HR|招聘|沟通')
)
SELECT *, CASE
    WHEN line = '面议' OR i = min(i) FILTER (like_pay) OVER (PARTITION BY card_id) THEN 'pay'
    WHEN contains(line, '·') AND length(line) < 30 THEN 'place'
    WHEN line IN ('博士', '硕士', '统招本科', '本科', '大专', '中专', '高中', '学历不限') THEN 'education'
    WHEN regexp_full_match(line, '经验不限|应届|在校|实习|无需经验|1年以下|1年以内|\d+-\d+年|\d+年以上')
        THEN 'work_year'
    WHEN regexp_full_match(line, '\d+人以上|\d+-\d+人|少于\d+人|20人以下') THEN 'com_size'
END AS kind
FROM lines
