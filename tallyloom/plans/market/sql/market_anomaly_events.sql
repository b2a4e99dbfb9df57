WITH events AS (
    SELECT trade_date, 'index_move' AS event_type, symbol, alert_level, change_pct AS measure,
           2::DOUBLE AS threshold,
           printf('%s %s by %.2f%%', symbol, if(change_pct > 0, 'rose', 'fell'), abs(change_pct))
               AS message
    FROM {{daily_index_moves}}
    WHERE alert_level IS NOT NULL
    UNION ALL
    SELECT trade_date, 'breadth_extreme', NULL, if(movers = advancing, 'warning', 'alert'),
           round(1000 * movers / total) / 1000, 0.85,
           printf('%d of %d stocks %s (%.1f%%)', movers, total,
                  if(movers = advancing, 'rose', 'fell'), round(1000 * movers / total) / 10)
    FROM (SELECT *, greatest(advancing, declining) AS movers FROM {{market_breadth_daily}})
    WHERE 100 * movers > 85 * total
)
SELECT trade_date,
       row_number() OVER (PARTITION BY trade_date ORDER BY alert_level, event_type DESC, symbol)
           ::INTEGER AS position,
       * EXCLUDE (trade_date)
FROM events
