WITH index_lists AS (
    SELECT trade_date, list(struct_pack(symbol, price, change_pct) ORDER BY symbol) AS entries
    FROM {{daily_index_moves}} GROUP BY trade_date
), sector_lists AS (
    SELECT trade_date,
           list(struct_pack(side, symbol, change_pct) ORDER BY side DESC, position) AS entries
    FROM {{sector_leaders_laggards}} GROUP BY trade_date
), counts AS (
    SELECT trade_date, struct_pack(advancing, declining, unchanged, total) AS breadth
    FROM {{market_breadth_daily}}
), event_lists AS (
    SELECT trade_date,
           list(struct_pack(event_type, symbol, alert_level, measure) ORDER BY position) AS entries,
           count(*) FILTER (alert_level = 'alert') AS alerts,
           count(*) FILTER (alert_level = 'warning') AS warnings
    FROM {{market_anomaly_events}} GROUP BY trade_date
)
SELECT trade_date, coalesce(index_lists.entries, []) AS indices,
       coalesce(sector_lists.entries, []) AS sectors, breadth,
       coalesce(event_lists.entries, []) AS anomalies,
       coalesce(alerts, 0) AS alert_count, coalesce(warnings, 0) AS warning_count
FROM (SELECT DISTINCT quoted_at::DATE AS trade_date FROM market_quotes)
LEFT JOIN index_lists USING (trade_date)
LEFT JOIN sector_lists USING (trade_date)
LEFT JOIN counts USING (trade_date)
LEFT JOIN event_lists USING (trade_date)
