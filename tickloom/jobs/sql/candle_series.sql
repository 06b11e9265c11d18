SELECT row_number() OVER (ORDER BY ts_bucket) AS point_no, ts_bucket, open, high, low, close,
       volume, tick_count::BIGINT AS tick_count
FROM stored_candles
WHERE symbol = 'QVORNX' AND ts_bucket >= TIMESTAMPTZ '2024-03-05 00:25:00+00'
