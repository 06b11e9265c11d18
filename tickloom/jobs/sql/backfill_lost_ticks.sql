WITH all_ticks AS (
    SELECT ts, symbol, price, size, order_type, false AS restored, id FROM ticks
    UNION ALL
    SELECT ts, symbol, price, size, order_type, true, record_id
    FROM {{conform_outbox_ticks}}
    ANTI JOIN ticks USING (ts, symbol, side, price, size, order_type, order_id)
    WHERE status = 'ok'
)
SELECT date_trunc('second', ts) AS ts_bucket, symbol,
       first(price ORDER BY ts, restored, id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, restored, id) AS close, sum(size)::BIGINT AS volume,
       count(*) AS tick_count, count(*) FILTER (restored) AS restored_ticks
FROM all_ticks
WHERE order_type <> 'CANCEL'
GROUP BY ALL
HAVING restored_ticks > 0
