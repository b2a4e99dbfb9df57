WITH history AS (
    SELECT *,
           list_transform([pay_0, pay_2, pay_3, pay_4, pay_5, pay_6],
                          lambda delay: if(delay < -1, -1, delay)) AS delays,
           list_transform([bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6],
                          lambda bill: if(bill < 0, 0, bill)) AS bills,
           bills[1] / nullif(limit_bal::DOUBLE + 1, 0) AS used,
           pay_amt1 / (bills[1]::DOUBLE + 1) AS covered
    FROM credit_accounts
)
SELECT account_id, if(education IN (0, 5, 6), 4, education) AS education,
       if(marriage = 0, 3, marriage) AS marriage,
       list_avg(delays) AS pay_avg_delay, pay_0 - pay_6 AS pay_delay_trend,
       len(list_filter(delays, lambda delay: delay >= 2))::INTEGER AS severe_delay_count,
       list_avg(bills) AS bill_avg, bills[1] - bills[6] AS bill_trend,
       list_stddev_samp(bills) / (bill_avg + 1) AS bill_cv,
       list_avg([pay_amt1, pay_amt2, pay_amt3, pay_amt4, pay_amt5, pay_amt6]) AS pay_amt_avg,
       pay_amt1 - pay_amt6 AS pay_amt_trend, used AS bill_to_limit,
       CASE WHEN used < 0 THEN 0 WHEN used > 5 THEN 5 ELSE used END AS credit_util_ratio,
       CASE WHEN covered < 0 THEN 0 WHEN covered > 10 THEN 10 ELSE covered END AS repay_coverage,
       limit_bal / (bill_avg + 1) AS limit_coverage
FROM history
