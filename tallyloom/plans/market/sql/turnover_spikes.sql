SELECT symbol, trade_date, traded / 1e6 AS turnover, sum(traded) OVER earlier / 5e6 AS baseline,
       turnover / baseline AS ratio
FROM (SELECT symbol, trade_date, last(amount ORDER BY quoted_at, quote_id) AS traded
      FROM {{typed_quotes}} WHERE amount IS NOT NULL GROUP BY ALL)
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 5 AND baseline > 0 AND 5 * traded > 2 * sum(traded) OVER earlier
