SELECT id, ts, symbol,
       count(*) FILTER (order_type = 'CANCEL') OVER recent AS cancels,
       count(*) FILTER (order_type = 'MARKET') OVER recent AS markets,
       cancels / nullif(markets, 0) AS cancel_to_fill
FROM ticks
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(ts)
                  RANGE BETWEEN 4999999 PRECEDING AND CURRENT ROW)
