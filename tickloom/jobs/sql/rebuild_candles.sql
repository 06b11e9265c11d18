SELECT * FROM {{candles_by_event_time}}
