SELECT column_name AS dimension, v::INTEGER AS code, count(*) AS accounts,
       count(outcome) AS labelled, 100 * avg(outcome) AS default_pct
FROM {{account_values}}
WHERE column_name IN ('pay_0', 'education', 'marriage', 'sex') AND v IS NOT NULL
GROUP BY ALL
