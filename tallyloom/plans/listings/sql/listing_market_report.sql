WITH counts AS (
    SELECT dimension, label, count(*) AS n
    FROM (UNPIVOT job_listings ON city, education, com_type, com_size, com_name
          INTO NAME dimension VALUE label)
    WHERE label <> ''
    GROUP BY ALL
)
SELECT *, (sum(n) OVER (PARTITION BY dimension))::BIGINT AS covered,
       (SELECT count(*) FROM job_listings) AS total, round(1000 * n / covered) / 10 AS pct,
       row_number() OVER (
           PARTITION BY dimension
           ORDER BY if(dimension = 'education', list_position(['博士', '硕士', '本科', '大专'], label), NULL)
                        NULLS LAST,
                    n DESC, label
       )::INTEGER AS position
FROM counts
QUALIFY dimension <> 'com_name' OR position <= 15
