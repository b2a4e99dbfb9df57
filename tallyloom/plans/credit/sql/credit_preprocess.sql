WITH derived AS {{credit_features}},
unscaled AS (
    SELECT account_id, limit_bal, age, if(COLUMNS('^(bill_amt\d)$') < 0, 0, COLUMNS('^(bill_amt\d)$')) AS "\1",
           COLUMNS('^pay_amt\d$'), derived.* EXCLUDE (account_id, education, marriage)
    FROM credit_accounts JOIN derived USING (account_id)
), scaled AS (
    SELECT account_id,
           (COLUMNS(* EXCLUDE (account_id)) - avg(COLUMNS(* EXCLUDE (account_id))) OVER ())
               / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (account_id))) OVER (), 0), 1) AS "\0"
    FROM unscaled
)
SELECT scaled.*, pay_0, pay_2, pay_3, pay_4, pay_5, pay_6, (sex = 2)::INTEGER AS sex_2,
       (derived.marriage = 2)::INTEGER AS marriage_2, (derived.marriage = 3)::INTEGER AS marriage_3,
       derived.education - 1 AS education_ord, default_next_month
FROM scaled JOIN derived USING (account_id) JOIN credit_accounts USING (account_id)
