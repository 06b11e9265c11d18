SELECT symbol, count(id) AS total_ticks,
       count(*) FILTER (order_type = 'CANCEL') AS cancels,
       count(*) FILTER (order_type = 'LIMIT') AS limits,
       count(*) FILTER (order_type = 'MARKET') AS markets,
       coalesce(avg(price), 0) AS avg_price, cancels / greatest(total_ticks, 1) AS cancel_ratio,
       count(ts_bucket) AS candles, coalesce(sum(volume), 0)::BIGINT AS volume,
       max(ts_bucket) AS last_bucket, arg_max(close, ts_bucket) AS last_close
FROM (SELECT * FROM ticks UNION ALL BY NAME SELECT * FROM stored_candles)
WHERE coalesce(ts, ts_bucket) >= TIMESTAMPTZ '2024-03-05 00:25:00+00'
GROUP BY symbol
