SELECT account_id, list_filter([
           {factor: 'delay', risk: CASE WHEN pay_0 >= 2 THEN 'high' WHEN pay_0 = 1 THEN 'medium'
                                        WHEN pay_0 < 1 THEN 'low' END},
           {factor: 'utilisation', risk: CASE WHEN used > 0.8 THEN 'high'
                                              WHEN used > 0.5 THEN 'medium' END},
           {factor: 'coverage', risk: CASE WHEN covered < 0.3 THEN 'high'
                                           WHEN covered < 0.7 THEN 'medium' END}
       ], lambda entry: entry.risk IS NOT NULL) AS factors
FROM (SELECT *, bill_amt1 / nullif(limit_bal::DOUBLE + 1, 0) AS used,
             pay_amt1 / nullif(bill_amt1::DOUBLE + 1, 0) AS covered
      FROM credit_accounts)
