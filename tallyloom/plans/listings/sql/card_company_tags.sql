WITH leftovers AS (
    SELECT card_id, i, line,
           length(line) > 5 AND NOT contains(line, '·')
               AND NOT regexp_full_match(line, '[A-Za-z0-9 ]+') AS candidate,
           length(line) < 15 AND regexp_matches(
               line, '会计|财务|审计|税务|^(经营|销售|基金|员工|业务|客户|产品|项目|互联网|O2O)') AS suspect
    FROM {{lines_with_roles}}
    WHERE kind IS NULL
      AND NOT regexp_matches(line, '经理|总监|主管|专员|回复|活跃|投递|关注|收藏|查看')
      AND NOT regexp_full_match(line, '[0-9,.]+|最佳雇主|优选雇主|[ABCD]轮|天使轮|已上市|未融资|不需要融资')
      AND NOT regexp_full_match(line, '民营|私企|国企|国有|央企|合资|外资|外商|欧美|上市公司|其它|事业单位|政府机关')
), choices AS (
    SELECT card_id, min(i) AS first_i,
           if(arg_min(suspect, i),
              coalesce(max(i) FILTER (NOT suspect AND length(line) BETWEEN 8 AND 29), min(i)),
              min(i)) AS chosen_i
    FROM leftovers WHERE candidate GROUP BY card_id
)
SELECT card_id, coalesce(any_value(line) FILTER (i = chosen_i), '') AS com_name,
       coalesce(list(line ORDER BY i) FILTER (
           length(line) < 30 AND i IS DISTINCT FROM first_i AND i IS DISTINCT FROM chosen_i), []) AS tags
FROM job_cards LEFT JOIN leftovers USING (card_id) LEFT JOIN choices USING (card_id)
WHERE len(card_lines) >= 5
GROUP BY card_id
