SELECT request_id, minutes AS lookback_min, count(ts_bucket) AS candles,
       arg_min(open, ts_bucket) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts_bucket) AS close, coalesce(sum(volume), 0)::BIGINT AS volume
FROM {{request_ranges}} r
LEFT JOIN stored_candles c ON c.symbol = r.symbol AND ts_bucket BETWEEN cutoff AND as_of
GROUP BY 1, 2
