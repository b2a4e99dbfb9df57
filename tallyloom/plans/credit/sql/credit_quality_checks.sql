SELECT count(*) AS accounts,
       count(*) FILTER (education NOT BETWEEN 1 AND 4) AS bad_education,
       count(*) FILTER (marriage NOT BETWEEN 1 AND 3) AS bad_marriage,
       (SELECT count(*) FROM {{account_values}} WHERE column_name LIKE 'bill%' AND v < 0)
           AS negative_bills,
       (SELECT count(DISTINCT account_id) FROM {{account_values}}
        WHERE column_name <> 'default_next_month' AND v IS NULL) AS incomplete_accounts,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (account_id) FROM credit_accounts))
           AS duplicate_accounts,
       count(*) FILTER (default_next_month = 1) AS defaulted,
       count(*) FILTER (default_next_month = 0) AS repaid,
       count(*) - count(default_next_month) AS unlabelled,
       round(100 * repaid / nullif(defaulted, 0)) / 100 AS imbalance
FROM credit_accounts
