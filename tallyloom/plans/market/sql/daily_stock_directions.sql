SELECT trade_date, symbol,
       CASE WHEN price > 0 AND prev_close > 0 THEN sign(price - prev_close)
            WHEN price_text <> '' THEN 0 END AS direction
FROM {{typed_quotes}}
WHERE kind = 'stock'
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quoted_at DESC, quote_id DESC) = 1
