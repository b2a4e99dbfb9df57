SELECT trade_date, count(*) FILTER (direction = 1) AS advancing,
       count(*) FILTER (direction = -1) AS declining, count(*) FILTER (direction = 0) AS unchanged,
       count(direction) AS total,
       if(declining = 0, 0, round(100 * advancing / declining) / 100) AS adv_decl_ratio,
       if(total = 0, 0, 100 * advancing / total) AS advancing_pct,
       if(total = 0, 0, 100 * declining / total) AS declining_pct
FROM {{daily_stock_directions}}
GROUP BY trade_date
