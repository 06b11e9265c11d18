SELECT symbol, c.ts_bucket + to_seconds(age) AS ts_bucket, first(close ORDER BY age) AS close,
       sum(if(age = 0, volume, 0))::BIGINT AS volume, min(age)::INT AS age_sec
FROM (SELECT *, unnest(range(11)) AS age FROM stored_candles) c
WHERE c.ts_bucket = date_trunc('second', c.ts_bucket)
GROUP BY 1, 2
