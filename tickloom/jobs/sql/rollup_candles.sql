SELECT width_sec, symbol, time_bucket(to_seconds(width_sec), ts_bucket) AS bar_start,
       first(open ORDER BY ts_bucket) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts_bucket) AS close, sum(volume)::BIGINT AS volume,
       sum(tick_count)::BIGINT AS tick_count, count(*) AS candles
FROM (SELECT *, unnest([5, 60, 300, 3600]) AS width_sec FROM stored_candles)
GROUP BY ALL
