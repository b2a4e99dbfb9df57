WITH closing AS (
    SELECT *, if(prev_close <> 0, round((coalesce(price, 0) - prev_close) / 10000), 0) AS cents
    FROM {{typed_quotes}}
    WHERE symbol IN ('idx01', 'idx02', 'idx03', 'idx04', 'idx05')
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT trade_date, symbol, quoted_at, coalesce(price, 0) / 1e6 AS price,
       coalesce(volume, 0) / 1e6 AS volume, coalesce(amount, 0) / 1e6 AS amount,
       cents / 100 AS price_change,
       if(prev_close <> 0, round(1e8 * cents / prev_close) / 100, 0) AS change_pct,
       CASE WHEN abs(change_pct) >= 4 THEN 'alert' WHEN abs(change_pct) >= 2 THEN 'warning' END
           AS alert_level
FROM closing
