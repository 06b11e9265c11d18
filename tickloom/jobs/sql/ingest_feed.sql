WITH ticks AS {{message_ticks}}
SELECT * FROM {{candles_by_batch}}
