-- Quotes with their numbers as whole millionths, so that rounding can be exact.
SELECT quote_id, kind, symbol, quoted_at, quoted_at::DATE AS trade_date, price AS price_text,
       if(regexp_full_match(COLUMNS('^(price|prev_close|volume|amount|sector_pct)$'), '-?\d+(\.\d+)?'),
          (TRY_CAST(COLUMNS('^(price|prev_close|volume|amount|sector_pct)$') AS DECIMAL(28, 6))
               * 1000000)::HUGEINT,
          NULL) AS "\1"
FROM (SELECT DISTINCT * FROM market_quotes)
