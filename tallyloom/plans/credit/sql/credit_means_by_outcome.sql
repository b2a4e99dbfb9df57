SELECT outcome AS default_next_month, column_name AS feature, count(v) AS n, avg(v) AS mean_value
FROM {{account_values}}
WHERE outcome IS NOT NULL AND regexp_full_match(column_name, 'limit_bal|age|.*_amt1|pay_\d')
GROUP BY ALL
