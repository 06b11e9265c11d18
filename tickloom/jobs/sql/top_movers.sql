SELECT bar_start AS window_start,
       (row_number() OVER (PARTITION BY bar_start ORDER BY abs(change_ratio) DESC, symbol))::INT
           AS place,
       symbol, open, close, change_ratio, volume
FROM (SELECT *, ((close - open) * 10000)::BIGINT / (open * 10000)::BIGINT AS change_ratio
      FROM {{rollup_candles}} WHERE width_sec = 300 AND open > 0 AND close > 0)
QUALIFY place <= 10
