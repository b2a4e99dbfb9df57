WITH bars AS (
    SELECT symbol, trade_date, first(price ORDER BY quoted_at, quote_id) AS opening,
           max(price) AS high, min(price) AS low, last(price ORDER BY quoted_at, quote_id) AS closing,
           last(volume ORDER BY quoted_at, quote_id) AS traded
    FROM {{typed_quotes}}
    WHERE price > 0
    GROUP BY ALL
)
SELECT symbol, trade_date, opening / 1e6 AS open_price, high / 1e6 AS high_price,
       low / 1e6 AS low_price, closing / 1e6 AS close_price, coalesce(traded, 0) / 1e6 AS volume,
       round(10000 * (closing - opening) / opening) / 100 AS change_pct,
       round(10000 * (closing - lag(closing) OVER series) / lag(closing) OVER series) / 100
           AS close_change_pct
FROM bars
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 30
