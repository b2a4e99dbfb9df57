WITH cells AS (
    SELECT * FROM {{account_values}}
    WHERE column_name NOT IN ('sex', 'education', 'marriage', 'default_next_month')
)
SELECT a.column_name AS column_a, b.column_name AS column_b, regr_count(a.v, b.v)::BIGINT AS n,
       nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (account_id)
GROUP BY ALL
