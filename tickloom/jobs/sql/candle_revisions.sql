WITH priced AS (
    SELECT *, date_trunc('second', ts) AS ts_bucket FROM ticks WHERE order_type <> 'CANCEL'
)
SELECT v.ts_bucket, v.symbol, v.batch_id, count(DISTINCT t.batch_id) AS revision,
       count(*) FILTER (t.batch_id = v.batch_id) AS added_ticks,
       first(price ORDER BY t.batch_id, ts, id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY t.batch_id, ts, id) AS close,
       sum(size)::BIGINT AS volume, count(*) AS tick_count
FROM (SELECT DISTINCT ts_bucket, symbol, batch_id FROM priced) v
JOIN priced t ON t.ts_bucket = v.ts_bucket AND t.symbol = v.symbol AND t.batch_id <= v.batch_id
GROUP BY ALL
