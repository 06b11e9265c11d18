SELECT date_trunc('second', ts) AS ts_bucket, symbol,
       first(price ORDER BY id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY id) AS close, sum(size)::BIGINT AS volume, count(*) AS tick_count
FROM ticks
WHERE order_type <> 'CANCEL'
GROUP BY ALL
