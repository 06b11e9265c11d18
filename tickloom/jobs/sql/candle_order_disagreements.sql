SELECT ts_bucket, symbol, e.open AS event_open, e.close AS event_close,
       a.open AS arrival_open, a.close AS arrival_close,
       b.open AS batch_open, b.close AS batch_close
FROM {{candles_by_event_time}} e
JOIN {{candles_by_arrival}} a USING (ts_bucket, symbol)
JOIN {{candles_by_batch}} b USING (ts_bucket, symbol)
WHERE e.open <> a.open OR e.open <> b.open OR e.close <> a.close OR e.close <> b.close
