SELECT 'whole' AS scheme,
       CASE WHEN rating >= 4 THEN '高分(4.0-5.0)' WHEN rating >= 3 THEN '中分(3.0-4.0)'
            WHEN rating >= 2 THEN '低分(2.0-3.0)' ELSE '极低(<2.0)' END AS band,
       count(*) AS n
FROM subject_ratings GROUP BY 2
UNION ALL
SELECT 'half',
       CASE WHEN rating >= 4.5 THEN '优秀(4.5-5.0)' WHEN rating >= 3.5 THEN '良好(3.5-4.5)'
            WHEN rating >= 2.5 THEN '一般(2.5-3.5)' ELSE '较差(<2.5)' END,
       count(*)
FROM subject_ratings GROUP BY 2
