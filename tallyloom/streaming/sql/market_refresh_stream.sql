SELECT * EXCLUDE (trade_date),
       CASE WHEN volume >= 1e8 THEN printf('%.2f亿', round(volume / 1e6) / 100)
            WHEN volume >= 1e4 THEN round(volume / 1e4)::BIGINT || '万'
            ELSE round(volume)::BIGINT::VARCHAR END AS volume_text
FROM {{tallyloom.plans.market:daily_index_moves}}
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
