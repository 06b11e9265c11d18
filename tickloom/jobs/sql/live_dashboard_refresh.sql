SELECT as_of, symbol, count(*) AS total_ticks,
       count(*) FILTER (order_type = 'CANCEL') AS cancels,
       count(*) FILTER (order_type = 'LIMIT') AS limits,
       count(*) FILTER (order_type = 'MARKET') AS markets,
       avg(price) AS avg_price, cancels / total_ticks AS cancel_ratio,
       count(DISTINCT date_trunc('second', ts)) FILTER (order_type <> 'CANCEL') AS candles,
       sum(if(order_type = 'CANCEL', 0, size))::BIGINT AS volume
FROM (SELECT *, TIMESTAMPTZ '2024-03-05 00:30:00+00' + to_seconds(unnest([0, 3, 6, 9])) AS as_of
      FROM ticks)
WHERE ts >= as_of - INTERVAL 5 MINUTE
GROUP BY as_of, symbol
