SELECT symbol, date_trunc('second', ts) - to_seconds(back) AS window_start,
       count(*) FILTER (order_type = 'CANCEL') AS cancels,
       count(*) FILTER (order_type = 'MARKET') AS markets,
       cancels / nullif(markets, 0) AS cancel_to_fill
FROM (SELECT *, unnest(range(5)) AS back FROM ticks WHERE order_type IN ('CANCEL', 'MARKET'))
GROUP BY 1, 2
