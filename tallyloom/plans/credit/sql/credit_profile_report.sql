WITH cells AS {{account_values}},
described AS (
    SELECT column_name, count(v) AS n, count(*) - count(v) AS null_count, avg(v) AS mean_value,
           stddev_samp(v) AS std_value, min(v)::DOUBLE AS min_value,
           quantile_cont(v::DOUBLE, 0.25) AS q1, quantile_cont(v::DOUBLE, 0.5) AS median_value,
           quantile_cont(v::DOUBLE, 0.75) AS q3, max(v)::DOUBLE AS max_value
    FROM cells GROUP BY column_name
)
SELECT *,
       if(regexp_matches(column_name, 'limit_bal|_amt'),
          (SELECT count(*) FROM cells
           WHERE cells.column_name = described.column_name
             AND v NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
          NULL) AS outlier_count
FROM described
