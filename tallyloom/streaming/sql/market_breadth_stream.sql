SELECT count(*) FILTER (direction = 1) AS advancing, count(*) FILTER (direction = -1) AS declining,
       count(*) FILTER (direction = 0) AS unchanged, count(direction) AS total,
       CASE WHEN 100 * advancing > 85 * total THEN 'warning'
            WHEN 100 * declining > 85 * total THEN 'alert' END AS alert_level
FROM (SELECT * FROM {{tallyloom.plans.market:daily_stock_directions}}
      QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol))
