SELECT kind, symbol, coalesce(nullif(symbol_name, ''), symbol) AS symbol_name,
       CASE WHEN q.symbol_name <> '' THEN quoted_at END AS named_at
FROM market_quotes q
QUALIFY row_number() OVER (
    PARTITION BY kind, symbol ORDER BY named_at DESC NULLS LAST, quote_id DESC) = 1
