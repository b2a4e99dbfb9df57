WITH cells AS (
    SELECT account_id, column_name, v
    FROM (SELECT account_id, COLUMNS(f.* EXCLUDE (account_id, education, marriage))::DOUBLE,
                 default_next_month
          FROM {{credit_features}} f JOIN credit_accounts USING (account_id))
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, regr_count(a.v, b.v)::BIGINT AS n,
       nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (account_id)
GROUP BY ALL
