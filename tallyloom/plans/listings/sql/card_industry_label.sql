WITH owners AS (
    SELECT card_id, arg_max(line, i) AS owner
    FROM {{lines_with_roles}}
    WHERE regexp_full_match(line, '民营|私企|国企|国有|央企|合资|外资|外商|欧美|上市公司|其它|事业单位|政府机关')
    GROUP BY card_id
)
SELECT card_id, CASE
    WHEN owner IN ('事业单位', '政府机关') THEN '科研/事业单位'
    WHEN regexp_matches(t, '互联网|电商|网络科技|软件|IT|计算机|在线|游戏|社交|移动|云|大数据')
        OR t LIKE '%智能%科技%' THEN '互联网'
    WHEN regexp_matches(t, '医疗|医药|制药|生物|医院|健康') THEN '医疗/医药'
    WHEN regexp_matches(t, '金融|银行|证券|保险|基金|投资|信托|支付') THEN '金融'
    WHEN regexp_matches(t, '教育|培训|院校|学术') THEN '教育/科研'
    WHEN regexp_matches(t, '半导体|芯片|电子|通信|运营商') THEN '半导体/电子'
    WHEN regexp_matches(t, '房地产|建筑|物业|装修|家居|建材') THEN '房地产/建筑'
    WHEN regexp_matches(t, '汽车|能源|电力|环保') THEN '能源/环保'
    WHEN regexp_matches(t, '制造|机械|自动化|设备|仪器|工业') THEN '制造业'
    WHEN regexp_matches(t, '零售|贸易|批发|进出口|百货|消费品|快消') THEN '商贸/零售'
    WHEN regexp_matches(t, '广告|传媒|文化|娱乐|影视|出版|媒体|设计') THEN '文化传媒'
    WHEN regexp_matches(t, '咨询|服务|外包|人力资源|法律') THEN '咨询/服务'
    WHEN regexp_matches(t, '物流|运输|快递|交通|航空') THEN '物流/交通'
    WHEN regexp_matches(t, '餐饮|酒店|旅游|休闲') THEN '旅游/酒店'
    WHEN regexp_matches(t, '政府|事业|公共|科研') THEN '科研/事业单位'
    WHEN regexp_matches(t, '科技|数据|信息') THEN '互联网'
    ELSE ''
END AS com_type
FROM (SELECT card_id, list_aggregate(card_lines, 'string_agg', ' ') AS t
      FROM job_cards WHERE len(card_lines) >= 5)
LEFT JOIN owners USING (card_id)
