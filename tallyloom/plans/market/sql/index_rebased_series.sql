WITH closes AS (
    SELECT symbol, trade_date, last(price ORDER BY quoted_at, quote_id) AS closing
    FROM {{typed_quotes}}
    WHERE price > 0 AND symbol IN ('idx01', 'idx02', 'idx03', 'idx04', 'idx05')
    GROUP BY symbol, trade_date
    QUALIFY dense_rank() OVER (ORDER BY trade_date DESC) <= 30
), changes AS (
    SELECT trade_date, symbol, 100 * (closing - base) / base AS pct
    FROM closes
    LEFT JOIN (SELECT symbol, closing AS base FROM closes
               WHERE trade_date = (SELECT min(trade_date) FROM closes)) USING (symbol)
)
SELECT trade_date, max(pct) FILTER (symbol = 'idx01') AS idx01,
       max(pct) FILTER (symbol = 'idx02') AS idx02, max(pct) FILTER (symbol = 'idx03') AS idx03,
       max(pct) FILTER (symbol = 'idx04') AS idx04, max(pct) FILTER (symbol = 'idx05') AS idx05
FROM changes
GROUP BY trade_date
