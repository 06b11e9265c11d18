SELECT *
FROM {{candles_by_event_time}}
JOIN (SELECT date_trunc('second', ts) AS ts_bucket, symbol, count(*) AS late_ticks
      FROM {{tick_lateness}}
      WHERE order_type <> 'CANCEL' AND lateness > 10000000
      GROUP BY ALL) USING (ts_bucket, symbol)
