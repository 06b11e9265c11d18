WITH ticks AS {{message_ticks}}
SELECT *
FROM (SELECT date_trunc('second', ts) AS ts_bucket, symbol, count(*) AS stored_ticks
      FROM ticks GROUP BY ALL)
LEFT JOIN {{candles_by_batch}} USING (ts_bucket, symbol)
