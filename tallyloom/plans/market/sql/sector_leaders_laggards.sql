WITH closing AS (
    SELECT trade_date, symbol, round(sector_pct / 10000) / 100 AS change_pct
    FROM {{typed_quotes}}
    WHERE kind = 'sector' AND sector_pct IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY quoted_at DESC, quote_id DESC) = 1
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY trade_date)::INTEGER AS sectors,
           row_number() OVER (PARTITION BY trade_date ORDER BY change_pct DESC, symbol)::INTEGER
               AS day_rank
    FROM closing
)
SELECT trade_date, 'top' AS side, day_rank AS position, symbol, change_pct, day_rank
FROM ranked WHERE day_rank <= 20
UNION ALL
SELECT trade_date, 'bottom', sectors + 1 - day_rank, symbol, change_pct, day_rank
FROM ranked WHERE sectors >= 20 AND day_rank > sectors - 20
