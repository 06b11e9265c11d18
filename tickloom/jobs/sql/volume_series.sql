SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts_bucket) AS point_no,
       ts_bucket, volume
FROM stored_candles
WHERE ts_bucket >= TIMESTAMPTZ '2024-03-05 00:00:00+00'
