SELECT ts_bucket, symbol, fault
FROM (SELECT ts_bucket, symbol,
             unnest(['off_second', 'high_below_low', 'open_outside', 'close_outside',
                     'price_below_floor', 'no_ticks', 'volume_too_small']) AS fault,
             unnest([ts_bucket <> date_trunc('second', ts_bucket), high < low,
                     open < low OR open > high, close < low OR close > high,
                     least(open, high, low, close) < 1, tick_count < 1,
                     volume < tick_count]) AS found
      FROM stored_candles)
WHERE found
