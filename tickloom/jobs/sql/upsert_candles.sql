SELECT ts_bucket, symbol,
       coalesce(s.open, n.open) AS open, greatest(s.high, n.high) AS high,
       least(s.low, n.low) AS low, coalesce(n.close, s.close) AS close,
       coalesce(s.volume, 0) + coalesce(n.volume, 0) AS volume,
       coalesce(s.tick_count, 0) + coalesce(n.tick_count, 0) AS tick_count,
       CASE WHEN s.open IS NULL THEN 'inserted' WHEN n.open IS NULL THEN 'kept' ELSE 'updated' END
           AS action
FROM stored_candles s FULL JOIN {{candles_by_batch}} n USING (ts_bucket, symbol)
