SELECT * REPLACE (coalesce(alert_count, 0) AS alert_count)
FROM {{candles_by_event_time}}
FULL JOIN (SELECT date_trunc('second', ts) AS ts_bucket, symbol, count(*) AS alert_count
           FROM {{spoofing_alerts}} GROUP BY ALL) USING (ts_bucket, symbol)
