WITH spoilt AS {{candles_by_batch}},
originals AS {{drop_redelivered_ticks}},
sound AS (WITH ticks AS (SELECT * FROM originals) SELECT * FROM {{candles_by_batch}})
SELECT sound.*, spoilt.tick_count - sound.tick_count AS removed_ticks,
       spoilt.volume - sound.volume AS removed_volume, spoilt.close AS old_close
FROM sound JOIN spoilt USING (ts_bucket, symbol)
WHERE spoilt.tick_count > sound.tick_count
