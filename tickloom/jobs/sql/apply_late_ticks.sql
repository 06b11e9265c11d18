WITH ticks AS {{message_ticks}}
SELECT * EXCLUDE (action) FROM {{upsert_candles}} WHERE action = 'updated'
